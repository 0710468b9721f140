"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_near_duplicate,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
    repetitive_rows,
)
from tests.support import session_options
from zonecast.llm import jaccard_join
from zonecast.llm.jaccard_join import (
    SelfJoin,
    drop_near_duplicates,
    cluster_similar_documents,
)
from zonecast.llm.shingle_sets import JaccardSimilarity
from zonecast.llm.support import tables
from zonecast.llm.support.components import connected_components
from zonecast.llm.support.tables import Workspace


def brute_force_similarity_classes(rows, similarity):
    """Return each row's shingle count, link count, and the row indices in its cluster."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return list(zip(map(len, shingle_sets), link_counts, clusters))


def min_doc_id(rows, members):
    return min((rows[n][0] for n in members if rows[n][0] is not None), default=None)


def drifting_rows():
    """Build a chain where only adjacent texts are similar, plus short small-vocabulary texts."""
    rng = random.Random(2)
    chain = [generate_text(9, 60)]
    for step in range(40):
        chain.append(make_near_duplicate(chain[-1], step, 8))
    short_texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 9)))
        for _ in range(200)
    ]
    return list(zip(rng.sample(range(1000), 241), chain + short_texts))


@pytest.mark.parametrize(
    ("build", "similarity"),
    [
        (repetitive_rows, JaccardSimilarity(3, 90)),
        (drifting_rows, JaccardSimilarity(1, 70)),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, build, similarity
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 4)
    rows = build()
    actual = collect_in_input_order(
        cluster_similar_documents(documents(spark, rows), similarity, count_links=True)
    )
    assert [
        (row["n_shingles"], row["n_links"], row["component_id"]) for row in actual
    ] == [
        (n_shingles, n_links, min_doc_id(rows, members))
        for n_shingles, n_links, members in brute_force_similarity_classes(
            rows, similarity
        )
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = repetitive_rows()
    clusters = [
        frozenset(members)
        for *_, members in brute_force_similarity_classes(rows, JaccardSimilarity())
    ]
    deduplicated = collect_in_input_order(drop_near_duplicates(documents(spark, rows)))
    assert sorted(min(clusters[row["row"]]) for row in deduplicated) == sorted(
        map(min, set(clusters))
    )
    assert all(
        row["doc_id"] == min_doc_id(rows, clusters[row["row"]]) for row in deduplicated
    )


def test_cluster_with_near_threshold_members_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 4)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    near_duplicates = [
        make_near_duplicate(generate_text(1, 200), n, 1 + n % 4) for n in range(90)
    ]
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2^64.
    colliding_texts = [
        "".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
    ]
    rows = list(enumerate([*near_duplicates, *near_duplicates[:9], *colliding_texts]))
    similarity = JaccardSimilarity(3, 90)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_in_input_order(
            cluster_similar_documents(
                documents(spark, rows), similarity, count_links=True
            )
        )
    assert [(row["n_links"], row["component_id"]) for row in actual] == [
        (n_links, min_doc_id(rows, members))
        for _, n_links, members in brute_force_similarity_classes(rows, similarity)
    ]


@pytest.mark.parametrize(
    ("size", "similarity", "count_links"),
    [
        (600, JaccardSimilarity(), False),
        (600, JaccardSimilarity(3, 90), True),
        (2400, JaccardSimilarity(3, 90), True),
    ],
)
def test_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, size, similarity, count_links
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 4)
    pair_counts, original_open = [], SelfJoin._open

    def spy_open(join, pairs, within):
        pair_counts.append(pairs.count())
        return original_open(join, pairs, within)

    monkeypatch.setattr(SelfJoin, "_open", spy_open)
    docs = documents(
        spark,
        [(n, make_near_duplicate(generate_text(1, 200), n, 1)) for n in range(size)],
    )
    actual = collect_in_input_order(
        cluster_similar_documents(docs, similarity, count_links)
    )
    assert {row["component_id"] for row in actual} == {0}
    assert not count_links or {row["n_links"] for row in actual} == {size - 1}
    assert sum(pair_counts) < 2.5 * size


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(10, 60), 50)
    edges = [
        *zip(path, path[1:]),
        *((100, n) for n in range(70, 99)),
        (5, 5),
        (3, 4),
        (4, 3),
    ]
    roots_df = connected_components(spark.createDataFrame(edges), Workspace(spark))
    expected = {4: 3, **dict.fromkeys(range(11, 60), 10)}
    expected |= dict.fromkeys([*range(71, 99), 100], 70)
    assert sorted(roots_df.collect()) == sorted(expected.items())


def test_similar_documents_job_matches_brute_force(job_rows, prepared):
    rows = read_prepared_rows(prepared)
    expected = {
        doc_id: (n_shingles, n_links, min_doc_id(rows, members))
        for (doc_id, _), (n_shingles, n_links, members) in zip(
            rows, brute_force_similarity_classes(rows, JaccardSimilarity(3, 90))
        )
    }
    assert (
        index_by_doc_id(
            job_rows("similar_documents"), "n_shingles", "n_links", "component_id"
        )
        == expected
    )
