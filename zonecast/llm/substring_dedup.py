"""Deduplicate repeated passages by streaming text through suffix automata.

The corpus is matched against itself. It is split into shards of bounded size, a suffix automaton
is built for each shard, and the automata are joined to the text. The matching statistics then
give the maximal spans to remove.

Matching all text against all shards would take quadratic time, so text is routed by anchor. Each
window of words gets a content-defined anchor (a minimizer), so equal windows have equal anchors,
and all windows with the same anchor go to one shard. Text whose anchors occur only once cannot
match and is skipped. Windows with a skewed anchor are routed again, using the whole window as the
anchor; only the first text containing the window is indexed, and the rest are matched against it.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import total
from zonecast.llm.suffix_automaton import SuffixAutomaton, find_maximal_matches
from zonecast.llm.support.arrays import (
    WordChunk,
    RollingHash,
    find_minimizer_runs,
    iter_word_chunks,
)
from zonecast.llm.support.expressions import (
    SPANS_TYPE,
    digest,
    merge_spans,
    coalesce_empty,
    temp_column_name,
)
from zonecast.llm.support.tables import (
    Workspace,
    broadcast_if_small,
    deduplicate_texts,
    fetch_texts,
    look_up,
)
from zonecast.llm.support.tasks import (
    make_arrow_udf,
    map_partitions,
    map_texts,
    iter_text_blocks,
)
from zonecast.operators.joins import skew_join

# Average number of words per shard, and per bundle of passages matched against a shard.
SHARD_WORDS = 1 << 14
BUNDLE_WORDS = 1 << 16
# An anchor that occurs in more locations than this is treated as skewed.
MOST_PLACES = 32
# Anchors that first occur in the same block of this many words of a text share a shard.
_HOME_WORDS = 256
_RESULT = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the document. Different
    texts with the same id are ordered by digest, and duplicate rows count as one document.
    Adds `n_words`, `n_removed`, the `removed` word spans, and `kept_text`: the remaining words
    joined by spaces. A null text has no words.
    """
    if window < 1:
        raise SettingsError("window must be positive")
    workspace = Workspace(docs.sparkSession)
    catalog = workspace.store(_build_text_catalog(docs))
    routed = _route_passages(docs, catalog, window, workspace)
    spans = _find_matched_spans(routed[0].unionByName(routed[1]), window, workspace)
    duplicates = catalog.join(spans, "text_no", "left")
    duplicates = duplicates.filter(F.col("spans").isNotNull() | (F.col("rows") > 1))
    duplicates = workspace.store(duplicates.select("digest", "first_id", "spans"))
    workspace.release(catalog, spans, *routed)

    temp_col = temp_column_name()
    result = F.col(temp_col)
    duplicates = broadcast_if_small(
        duplicates, 64 + 32 * F.size(F.coalesce("spans", F.array()))
    )
    is_duplicate = result["first_id"].isNotNull() & ~result["first_id"].eqNullSafe(
        F.col("doc_id")
    )
    dedup_udf = make_arrow_udf(
        docs.sparkSession,
        lambda *columns: _remove_duplicate_spans(*columns, window),
        _RESULT,
    )
    df = look_up(docs, duplicates, {"digest": digest("text")}, temp_col)
    df = df.withColumn(
        temp_col,
        dedup_udf(coalesce_empty("text").cast("binary"), result["spans"], is_duplicate),
    )
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: result[field] for field in fields}).drop(temp_col)


def _build_text_catalog(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a `text_no` that increases in corpus order."""
    return (
        docs.groupBy(digest("text").alias("digest"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
        .orderBy(F.asc_nulls_last("first_id"), "digest")
        .withColumn("text_no", F.monotonically_increasing_id())
    )


def _route_passages(
    docs: DataFrame, catalog: DataFrame, window: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate passages from both routing passes, each with its shard key (`home`).

    A passage is the `text` of `words` words starting at `offset` in text `text_no`. It is matched
    against its assigned shard, and is also indexed in that shard if it is a `reference`.
    """
    text_keys = catalog.select("digest", "text_no", F.lit(0).alias("offset"))
    texts = deduplicate_texts(docs).join(text_keys, "digest")
    anchors = workspace.store(
        _compute_anchor_runs(texts, window, max(2 * window // 5, 1))
    )
    marks = workspace.store(
        _mark_repeated_anchors(anchors, exact=False).join(
            text_keys, ["text_no", "offset"]
        )
    )
    workspace.release(anchors)
    first_pass = workspace.store(_extract_passages(fetch_texts(docs, marks), window))

    skewed_passages = first_pass.filter(F.col("home").isNull()).select(
        "text_no", "offset", "text"
    )
    window_anchors = workspace.store(
        _compute_anchor_runs(skewed_passages, window, window)
    )
    marked_passages = skewed_passages.join(
        _mark_repeated_anchors(window_anchors, exact=True), ["text_no", "offset"]
    )
    second_pass = workspace.store(_extract_passages(marked_passages, window))
    workspace.release(marks, window_anchors)
    return first_pass, second_pass


def _compute_anchor_runs(passages: DataFrame, window: int, size: int) -> DataFrame:
    """Find runs of windows sharing a `size`-word anchor, with their start (`first`) and length (`windows`).

    Long texts are hashed in chunks. A run that crosses a chunk boundary counts as two occurrences,
    which at worst routes a few extra windows that match nothing.
    """

    def compute_chunk_runs(block: pa.RecordBatch, chunk: WordChunk) -> list:
        words = chunk.words
        word_hashes = RollingHash(chunk.data).between(words.starts, words.ends)
        runs = find_minimizer_runs(word_hashes, words.bounds, window, size)
        runs, anchor_hashes = runs.folded(
            RollingHash(word_hashes).between(runs.anchor, runs.anchor + size)
        )
        passage_keys = [block[name].take(runs.row) for name in ("text_no", "offset")]
        starts = runs.first - words.bounds[runs.row] + chunk.skipped[runs.row]
        return [
            anchor_hashes.view("int64"),
            *passage_keys,
            starts,
            runs.windows,
            runs.occurrences,
        ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in (
            batch[rows] for batch in batches for rows in iter_text_blocks(batch["text"])
        ):
            yield from (
                compute_chunk_runs(block, chunk)
                for chunk in iter_word_chunks(block["text"], window)
            )

    schema = (
        "anchor long, text_no long, offset int, first int, windows int, occurrences int"
    )
    return map_partitions(
        passages.select("text_no", "offset", "text"), process_partition, schema
    )


def _mark_repeated_anchors(anchors: DataFrame, exact: bool) -> DataFrame:
    """Collect each passage's runs with a repeated anchor, adding a shard key and `reference` flag.

    The shard key (`home`, null if skewed) is derived from the anchor's earliest text, so a long
    repeat stays together. `exact` indicates that the anchors are whole windows.
    """
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"),
        F.count("*").alias("places"),
        F.min("text_no").alias("earliest"),
        F.min("first").alias("from"),
    )
    runs = skew_join(anchors, anchor_stats.filter(F.col("count") > 1), "anchor")
    shard_key = F.xxhash64("earliest", F.floor(F.col("from") / _HOME_WORDS))
    is_earliest = F.col("text_no") == F.col("earliest")
    mark = F.struct(
        "first",
        "windows",
        (
            shard_key if exact else F.when(F.col("places") <= MOST_PLACES, shard_key)
        ).alias("home"),
        (is_earliest if exact else is_earliest | (F.col("count") > 2)).alias(
            "reference"
        ),
    )
    return runs.groupBy("text_no", "offset").agg(
        F.sort_array(F.collect_list(mark)).alias("marks")
    )


def _extract_passages(marked_texts: DataFrame, window: int) -> DataFrame:
    """Extract one passage for each span of adjacent marks with the same shard key."""

    def process_block(block: pa.RecordBatch) -> list:
        rows = []
        for text_no, offset, text, marks in zip(*block.columns):
            words = text.as_buffer().to_pybytes().split()
            for start, end, shard_key, is_reference in _merge_adjacent_marks(
                marks.values
            ):
                passage_words = words[start : end + window - 1]
                passage_key = text_no.as_py(), offset.as_py() + start
                rows.append(
                    (
                        *passage_key,
                        b" ".join(passage_words),
                        len(passage_words),
                        shard_key,
                        is_reference,
                    )
                )
        return list(zip(*rows))

    schema = (
        "text_no long, offset int, text binary, words int, home long, reference boolean"
    )
    return map_texts(
        marked_texts.select("text_no", "offset", "text", "marks"), process_block, schema
    )


def _merge_adjacent_marks(marks: pa.StructArray) -> list[list]:
    merged = []
    for start, num_windows, shard_key, is_reference in zip(
        *(field.to_pylist() for field in marks.flatten())
    ):
        if merged and merged[-1][1:3] == [start, shard_key]:
            merged[-1][1] += num_windows
            merged[-1][3] |= is_reference
        else:
            merged.append([start, start + num_windows, shard_key, is_reference])
    return merged


def _find_matched_spans(
    passages: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return, per `text_no`, the `spans` of at least `window` words that match earlier text.

    The automata are broadcast if their total size is small enough. Otherwise, each is sent only
    to the tasks that process a bundle for its shard.
    """
    passages = passages.filter(F.col("home").isNotNull())
    num_shards = (
        1 + passages.filter("reference").agg(total("words")).first()[0] // SHARD_WORDS
    )
    passages = passages.withColumn("shard", F.pmod("home", F.lit(num_shards)))
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("text_no", "offset", "text"))
    ).alias("passages")

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for shard, shard_passages in zip(
                batch["shard"].to_pylist(), batch["passages"]
            ):
                yield [
                    [shard],
                    [
                        SuffixAutomaton.build(
                            _iter_positioned_words(shard_passages.values)
                        ).to_bytes()
                    ],
                ]

    def match_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for automaton_bytes, bundle in zip(batch["automaton"], batch["passages"]):
                automaton = SuffixAutomaton.from_bytes(automaton_bytes.as_py())
                bundle_statistics = automaton.matching_statistics(
                    _iter_positioned_words(bundle.values)
                )
                text_numbers, offsets = (
                    field.to_pylist() for field in bundle.values.flatten()[:2]
                )
                spans = [
                    (text_no, offset + start, offset + end)
                    for text_no, offset, statistics in zip(
                        text_numbers, offsets, bundle_statistics
                    )
                    for start, end in find_maximal_matches(statistics, window)
                ]
                yield list(zip(*spans))

    references = passages.filter("reference").groupBy("shard").agg(sorted_passages)
    automata = workspace.store(
        map_partitions(references, build_automata, "shard long, automaton binary")
    )
    bundle_counts = passages.groupBy("shard").agg(
        F.ceil(F.sum("words") / BUNDLE_WORDS).alias("bundles")
    )
    bundle_id = F.pmod(F.xxhash64("text_no", "offset"), F.col("bundles"))
    bundles = (
        skew_join(passages, bundle_counts, "shard")
        .groupBy("shard", bundle_id)
        .agg(sorted_passages)
    )
    joined = skew_join(
        bundles, broadcast_if_small(automata, F.length("automaton")), "shard"
    )
    schema = "text_no long, start long, end long"
    spans = map_partitions(
        joined.select("automaton", "passages"), match_bundles, schema
    ).groupBy("text_no")
    merged_spans = merge_spans(F.collect_list(F.struct("start", "end")))
    result = workspace.store(spans.agg(merged_spans.alias("spans")))
    workspace.release(automata)
    return result


def _iter_positioned_words(
    passages: pa.StructArray,
) -> Iterator[tuple[int, list[bytes]]]:
    for text_no, offset, text in zip(
        *(field.to_pylist() for field in passages.flatten())
    ):
        yield (text_no << 32) + offset, text.split()


def _remove_duplicate_spans(
    texts: pa.Array, spans: pa.Array, duplicate_flags: pa.Array, window: int
) -> list[tuple]:
    """Remove `spans` from each text and return rows matching the `_RESULT` schema.

    A duplicate of an earlier text has all its words removed if it is at least `window` words long.
    """
    results = []
    for text, removed_spans, is_duplicate in zip(
        texts, spans.to_pylist(), duplicate_flags.to_pylist()
    ):
        words = text.as_py().split()
        num_words, removed_spans = len(words), removed_spans or []
        if is_duplicate and num_words >= window:
            removed_spans = [{"start": 0, "end": num_words}]
        gaps = zip(
            [0, *(span["end"] for span in removed_spans)],
            [*(span["start"] for span in removed_spans), num_words],
        )
        kept_words = (
            [word for start, end in gaps for word in words[start:end]]
            if removed_spans
            else words
        )
        results.append(
            (
                num_words,
                num_words - len(kept_words),
                removed_spans,
                b" ".join(kept_words),
            )
        )
    return results
