"""Test suffix automata and substring deduplication against brute-force references."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    repetitive_rows,
)
from zonecast.llm import substring_dedup
from zonecast.llm.substring_dedup import remove_repeated_passages
from zonecast.llm.suffix_automaton import SuffixAutomaton
from zonecast.llm.support import tables
from zonecast.llm.support.arrays import PIECE_BYTES


def reference_substring_dedup(rows, window):
    """Yield the word count, removed word count and deduplicated text for each row."""
    tokenised_docs, first_occurrence = [], {}
    for doc_id, text in rows:
        text_bytes = (text or "").encode()
        tokenised_docs.append(
            (
                (doc_id is None, doc_id or 0, hashlib.sha256(text_bytes).digest()),
                text_bytes.split(),
            )
        )
    for sort_key, words in sorted(tokenised_docs):
        for i in range(len(words) - window + 1):
            first_occurrence.setdefault(tuple(words[i : i + window]), (sort_key, i))
    for sort_key, words in tokenised_docs:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if first_occurrence[tuple(words[i : i + window])] < (sort_key, i):
                removed_positions.update(range(i, i + window))
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield len(words), len(removed_positions), kept_bytes.decode()


def outcome(result_df):
    return [
        (row["n_words"], row["n_removed"], row["kept_text"])
        for row in collect_in_input_order(result_df)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=12),
    st.integers(0, 90),
)
def test_matching_statistics_return_longest_earlier_matches(references, query, start):
    def tokenise(text):
        return [letter.encode() for letter in text]

    def occurs_before(substring, position):
        return any(
            substring in text[: max(position - 20 * n, 0)]
            for n, text in enumerate(references)
        )

    original = SuffixAutomaton.build(
        (20 * n, tokenise(text)) for n, text in enumerate(references)
    )
    automaton = SuffixAutomaton.from_bytes(original.to_bytes())
    expected = [
        sum(
            occurs_before(query[first : end + 1], start + end)
            for first in range(end + 1)
        )
        for end in range(len(query))
    ]
    assert list(automaton.matching_statistics([(start, tokenise(query))])) == [expected]


def test_handles_edge_cases_across_shards_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 300)
    monkeypatch.setattr(substring_dedup, "BUNDLE_WORDS", 500)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    rows = repetitive_rows()
    assert outcome(remove_repeated_passages(documents(spark, rows))) == list(
        reference_substring_dedup(rows, 20)
    )


def test_handles_small_vocabulary_with_high_frequency_anchors(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 80)))) for n in range(60)]
    result_df = remove_repeated_passages(documents(spark, rows), window=8)
    assert outcome(result_df) == list(reference_substring_dedup(rows, 8))


def test_job_matches_reference(job_rows, prepared):
    rows = read_prepared_rows(prepared)
    expected = {
        doc_id: (n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for (doc_id, _), (n_words, n_removed, kept_text) in zip(
            rows, reference_substring_dedup(rows, 20)
        )
    }
    result = job_rows("repeated_passages")
    assert index_by_doc_id(result, "n_words", "n_removed", "kept_sha256") == expected


def test_removes_duplicates_across_chunk_boundaries(spark):
    rng = random.Random(6)
    words = [f"{rng.randrange(10**9):015d}" for _ in range(3 * PIECE_BYTES // 16)]
    boundary = PIECE_BYTES // 16
    excerpts = [
        words[boundary - offset : boundary - offset + 20] for offset in (41, 20, 19)
    ]
    words += words[2 * boundary - 70 : 2 * boundary + 30]
    rows = list(
        enumerate(
            map(" ".join, [*excerpts, words, words[boundary - 9 : boundary + 11]])
        )
    )
    assert outcome(remove_repeated_passages(documents(spark, rows))) == list(
        reference_substring_dedup(rows, 20)
    )
