"""Interleave sources by target weight, keeping each within one block of its target at all times.

Each source's documents are shuffled and split into blocks, which fill that source's slots in a
Pfair schedule. This runs on a narrow projection, which is joined back to the documents once.
Per-source data stays in a DataFrame. Only the distinct weights are collected to the driver, and
when they are derived from source sizes, there are at most sqrt(2n) of them for n blocks.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column, or_zero, total
from zonecast.llm.pfair import Schedule
from zonecast.llm.support.expressions import digest, coalesce_empty, temp_column_name
from zonecast.llm.support.tables import Workspace
from zonecast.operators.joins import find_skewed_keys, salted_join, skew_join
from zonecast.operators.ranking import with_row_number, with_running_total
from zonecast.operators.relational import create_literal_df
from zonecast.session import get_shuffle_partitions

PLACE = (
    "target_weight",
    "block",
    "epoch",
    "release",
    "deadline",
    "slot",
    "block_offset",
)
WHEN_EXHAUSTED = ("stop", "repeat", "skip")

_COPIES_PER_TASK = 1 << 16
_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EXACT_TIMES = {
    "timestampFormat": _MICROSECONDS + "XXX",
    "timestampNTZFormat": _MICROSECONDS,
}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_size: int = 4,
    size: Column | None = None,
    slots: int | None = None,
    temperature: float = 1.0,
    when_exhausted: str = "stop",
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mixture.

    To read the mixture in order, sort the `selected` rows by `slot` and `block_offset`.

    A block holds `block_size` documents, or `block_size` units of `size`, such as a token count
    (null or negative values count as 0). A document belongs to the block in which it starts. If
    `weights` is omitted, a source's weight is its block count to the power of 1 / `temperature`.
    `slots` is the length of the mixture and defaults to the total block count. `when_exhausted`
    controls what happens when a source runs out of blocks:

    * "stop": end the mixture, preserving the weights without repeating data.
    * "repeat": restart the source, adding a row per document for each `epoch` after 0.
    * "skip": skip the source's slots. The other sources keep their relative proportions.

    The output also includes the source's `target_weight`, the `block`, and its `release` and
    `deadline`. No rows are dropped: unscheduled rows, such as those from a source without a
    positive weight, have null scheduling columns and are not selected. A null `source` is treated
    as "". Deadline ties are broken by higher weight, then by source name. Duplicate rows get
    consecutive positions. Texts only seed the shuffle, so they may be null or of any length. Empty
    input produces empty output.
    """
    if block_size < 1 or not temperature > 0 or (slots or 0) < 0:
        raise SettingsError(
            "block_size and temperature must be positive, and slots not negative"
        )
    if when_exhausted not in WHEN_EXHAUSTED:
        raise SettingsError(f"when_exhausted must be one of {WHEN_EXHAUSTED}")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise SettingsError("weights must be finite and not negative")
    workspace = Workspace(docs.sparkSession)
    key = temp_column_name()
    row_json = F.to_json(F.struct(*map(column, docs.columns)), _EXACT_TIMES)
    keyed_docs = docs.withColumn(key, digest(row_json))

    block_assignments = workspace.store(
        _assign_blocks(keyed_docs, key, size, block_size, seed)
    )
    sources = workspace.store(
        _compute_source_weights(block_assignments, weights, temperature)
    )
    weight_groups = (
        sources.groupBy("weight").agg(F.count("*"), total("blocks")).collect()
    )
    slots = (
        sum(num_blocks for *_, num_blocks in weight_groups) if slots is None else slots
    )
    schedule = Schedule({weight: count for weight, count, _ in weight_groups}, slots)
    source_slots = workspace.store(
        skew_join(schedule.table(workspace), sources, ["weight", "rank"])
    )

    target_weights = sources.select(
        "source", (F.col("weight") / schedule.total_weight).alias("share")
    )
    scheduled = skew_join(
        block_assignments,
        _assign_blocks_to_slots(source_slots, when_exhausted),
        ["source", "block"],
        "left",
    )
    scheduled = skew_join(scheduled, target_weights, "source", "left").withColumn(
        PLACE[0], or_zero("share")
    )
    positions = Workspace(docs.sparkSession).store(scheduled.select(key, *PLACE))
    workspace.release_all()

    unique_docs = keyed_docs.drop(*PLACE).dropDuplicates([key])
    skewed_keys = find_skewed_keys(positions, key)
    joined = (
        salted_join(positions, unique_docs, key, skewed_keys)
        if skewed_keys
        else positions.join(unique_docs, key)
    )
    mixture = joined.select(*map(column, unique_docs.columns), *PLACE).drop(key)
    return mixture.withColumn("selected", F.col("slot").isNotNull())


def _assign_blocks(
    docs: DataFrame, key: str, size: Column | None, block_size: int, seed: int
) -> DataFrame:
    """Return each row's key, `source`, `block`, `block_offset` and cumulative `blocks` count."""
    doc_size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(0))
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    row_counts = docs.groupBy(
        key, coalesce_empty("source"), sort_hash, doc_size.cast("long")
    ).count()
    row_counts = row_counts.toDF(key, "source", "shuffled", "amount", "copies")
    num_copies = F.col("copies")
    doc_size = F.col("amount")
    running_totals = with_running_total(
        row_counts, doc_size * num_copies, order=["shuffled", key], by=["source"]
    )

    # Explode in two stages so that a heavily duplicated row is spread across many tasks.
    chunk_starts = F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_TASK)))
    chunks = running_totals.withColumn("first", chunk_starts)
    chunks = chunks.repartition(get_shuffle_partitions(docs.sparkSession), key, "first")
    chunk_end = F.least(F.col("first") + (_COPIES_PER_TASK - 1), num_copies)
    return chunks.withColumn(
        "copy", F.explode(F.sequence("first", chunk_end))
    ).selectExpr(
        key,
        "source",
        f"(running - copy * amount) DIV {block_size} AS block",
        f"(running - copy * amount) % {block_size} AS block_offset",
        f"(running - least(amount, 1)) DIV {block_size} + 1 AS blocks",
    )


def _compute_source_weights(
    df: DataFrame, weights: Mapping[str, float] | None, temperature: float
) -> DataFrame:
    """Return sources with a positive `weight`, their `blocks` count and `rank` in that weight."""
    sources = df.groupBy("source").agg(F.max("blocks").alias("blocks"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("blocks", 1 / temperature))
    else:
        positive_weights = [
            (name, float(weight)) for name, weight in weights.items() if weight > 0
        ]
        weights_df = create_literal_df(
            df.sparkSession, positive_weights, {"source": "string", "weight": "double"}
        )
        sources = weights_df.join(sources, "source", "left").fillna({"blocks": 0})
    return with_row_number(sources, order=["source"], by=["weight"]).drop("group_size")


def _assign_blocks_to_slots(source_slots: DataFrame, when_exhausted: str) -> DataFrame:
    """Assign a `block` and `epoch` to each slot that can be filled under `when_exhausted`."""
    is_exhausted = F.col("turn") >= F.col("blocks")
    if when_exhausted == "stop":
        (stop_slot,) = source_slots.filter(is_exhausted).agg(F.min("slot")).first()
        source_slots = (
            source_slots
            if stop_slot is None
            else source_slots.filter(F.col("slot") < stop_slot)
        )
    source_slots = source_slots.filter(
        F.col("blocks") > 0 if when_exhausted == "repeat" else ~is_exhausted
    )
    block_exprs = "turn % blocks AS block", "turn DIV blocks AS epoch"
    return source_slots.selectExpr(
        "source", *block_exprs, "release", "deadline", "slot"
    )
