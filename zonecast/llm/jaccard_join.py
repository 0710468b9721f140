"""Exact n-gram Jaccard self-join using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate documents by shingle set and apply a prefix filter. A set whose estimated rarest
   shingles occur in no other set cannot have a match, so it is pruned immediately.
2. Partition the remaining sets into small groups of similar sets. Each group is stored with the
   union of its tokens, which forms one row of the matrix.
3. Derive token frequencies from the matrix columns. Similar sets share one of their rarest
   tokens, so a query only probes groups indexed under such a token, and only if enough tokens
   follow it on both sides (positional filtering).
4. Use a query's overlap with a group's union as an upper bound on its overlap with any member.
   Only groups whose bound meets the threshold are verified member by member.
5. To count links, find the core of each large component: the sets so close to its centroid that
   any two must be similar. Cores are grouped separately and only compared with sets outside them.

No step introduces false negatives. Shingles are compared by their length and a 56-bit hash.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import holds, or_zero
from zonecast.llm.shingle_sets import JaccardSimilarity, min_hash, set_key
from zonecast.llm.support.components import connected_components
from zonecast.llm.support.expressions import (
    WORD_PATTERN,
    digest,
    coalesce_empty,
    temp_column_name,
)
from zonecast.llm.support.tables import Workspace, fetch_texts, look_up
from zonecast.llm.support.tasks import map_partitions, map_texts
from zonecast.operators.joins import skew_join

# Approximate limits on sets and tokens per group. A single set may exceed the token limit.
GROUP_SETS = 64
GROUP_TOKENS = 1 << 16


def cluster_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    count_links: bool = False,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Texts without words match nothing. Null ids are ignored if the component has a non-null id.
    With `count_links`, also add `n_links`, the number of other similar rows. The cost for a cluster
    of near-duplicates is linear in its size, times the number of groups of borderline members.
    """
    self_join = SelfJoin(docs, similarity)
    components = self_join.classes().select(
        "digest", "key", "size", F.col("leader.doc_id").alias("leader")
    )
    lookup_col = temp_column_name()
    matched = F.col(lookup_col)
    output_cols = {
        "n_shingles": or_zero(matched["size"]).cast("long"),
        "component_id": F.when(matched.isNull(), F.col("doc_id")).otherwise(
            matched["leader"]
        ),
    }
    if count_links:
        components = skew_join(components, self_join.link_counts(), "key")
        output_cols["n_links"] = or_zero(matched["n_links"])
    components = self_join.finish(components)
    return (
        look_up(docs, components, {"digest": digest("text")}, lookup_col)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` (nulls last) in each connected component.

    Exact duplicate rows are removed too. Rows without words are singletons and are all kept.
    """
    key_col = temp_column_name()
    self_join = SelfJoin(docs, similarity)
    representatives = self_join.finish(
        self_join.classes().filter("digest = leader.digest").select("leader")
    )
    has_words = holds(F.col("text").rlike(WORD_PATTERN))
    return (
        docs.filter(has_words)
        .withColumn(key_col, _representative_sort_key(F.col("doc_id"), digest("text")))
        .join(representatives.toDF(key_col), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
        .unionByName(docs.filter(~has_words))
    )


class SelfJoin:
    """Similarity self-join of a document table, backed by a token-group matrix."""

    def __init__(self, docs: DataFrame, similarity: JaccardSimilarity):
        self._similarity = similarity
        self._space = workspace = Workspace(docs.sparkSession)
        texts = workspace.store(self._describe(docs))
        sets = workspace.store(_index_distinct_sets(texts))
        candidates = workspace.store(_filter_candidate_sets(sets))
        # Prefixes account for most of both tables and are only needed by the prefix filter.
        self._texts = workspace.store(texts.select("digest", "key"))
        self._sets = workspace.store(sets.drop("prefix"))
        workspace.release(texts, sets)
        members = workspace.store(self._tokens(fetch_texts(docs, candidates)))
        workspace.release(candidates)
        self._build_matrix(members)

    def classes(self) -> DataFrame:
        """Return the set `key`, `size` and component `leader` per `digest` of a text with words."""
        sets = _replace_with_roots(
            self._sets.select("set", "key", "size", "first"), "set", self._roots
        )
        representatives = sets.groupBy("set").agg(F.min("first").alias("leader"))
        components = skew_join(sets, representatives, "set").select(
            "key", "size", "leader"
        )
        return skew_join(
            self._texts.select("digest", "key").distinct(), components, "key"
        )

    def link_counts(self) -> DataFrame:
        """Return `n_links` per set `key`: the number of other rows similar to a row with that set.

        Sets in the same core are known to be similar, so they are counted without being compared.
        """
        similarity = self._similarity
        cores = self._regroup_by_cores()

        def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for queries, members, within, adjacency in _compare_groups(
                batches, similarity
            ):
                query_cores, member_cores = (
                    side.field("core").to_numpy() for side in (queries, members)
                )
                adjacency &= query_cores[:, None] != member_cores
                yield [
                    queries.field("set"),
                    adjacency @ members.field("rows").to_numpy(),
                ]
                if not within:
                    yield [
                        members.field("set"),
                        adjacency.T @ queries.field("rows").to_numpy(),
                    ]

        candidates = self._open(self._group_pairs(cores), within=True)
        match_counts = map_partitions(
            candidates, count_matches, "set long, partners long"
        ).groupBy("set")
        match_counts = match_counts.agg(F.sum("partners").alias("partners"))
        sets = _replace_with_roots(
            self._sets.selectExpr("set", "key", "rows", "set AS core"), "core", cores
        )
        sets = skew_join(
            sets, sets.groupBy("core").agg(F.sum("rows").alias("alike")), "core"
        )
        n_links = or_zero("partners") + F.col("alike") - 1
        return sets.join(match_counts, "set", "left").select(
            "key", n_links.alias("n_links")
        )

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize `result` and release the join's intermediate tables."""
        materialized = Workspace(result.sparkSession).store(result)
        self._space.release_all()
        return materialized

    def _build_matrix(self, members: DataFrame) -> None:
        """Build the groups and prefix index from the materialized `members`, and release it."""
        self.groups = self._space.store(_assign_groups(members))
        self._space.release(members)
        self._prefixes = self._space.store(self._rarest_tokens())

    @cached_property
    def _roots(self) -> DataFrame:
        """Mapping from each linked set (`node`) to the minimum set id in its component (`root`).

        The first pass pairs each group with one hub per token: the group whose set has the largest
        `reach` minus `size`. This connects a cluster of near-duplicates in linear time. The second
        pass is exhaustive, but can skip sets that are already connected.
        """
        workspace = self._space
        hub_group = F.min(F.struct(F.col("size") - F.col("reach"), "group"))["group"]
        hubs = self._prefixes.groupBy("token").agg(hub_group.alias("other"))
        spokes = skew_join(
            self._prefixes.select("token", "group").distinct(), hubs, "token"
        )
        hub_pairs = workspace.store(_normalize_pairs(spokes))
        roots = connected_components(
            self._spanning_links(self._open(hub_pairs, within=True)), workspace
        )

        remaining_pairs = self._group_pairs(roots).join(
            hub_pairs, ["group", "other"], "left_anti"
        )
        candidates = self._open(
            self._with_known_roots(remaining_pairs, roots), within=False
        )
        merged_roots = connected_components(self._spanning_links(candidates), workspace)
        return _replace_with_roots(roots, "root", merged_roots).unionByName(
            merged_roots
        )

    def _regroup_by_cores(self) -> DataFrame:
        """Map each core set (`node`) to the minimum set id in its core (`root`).

        If any cores exist, rebuild the matrix so that each core has its own groups.
        """
        workspace, roots = self._space, self._roots
        component_sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("sets"))
        large_components = workspace.store(
            component_sizes.filter(F.col("sets") > GROUP_SETS)
        )
        if large_components.isEmpty():
            return roots.limit(0)
        sets = self.groups.select("family", F.inline("members"))
        sets_with_roots = _replace_with_roots(
            sets.selectExpr("set", "tokens", "set AS root"), "root", roots
        )
        core_candidates = workspace.store(
            skew_join(sets_with_roots, large_components, "root")
        )
        core_sets = workspace.store(_find_core_sets(core_candidates, self._similarity))
        core_ids = core_sets.groupBy("root").agg(F.min("set").alias("first"))
        cores = workspace.store(
            skew_join(core_sets, core_ids, "root").selectExpr("set node", "first root")
        )

        labels = {
            col_name: F.coalesce("root", col_name) for col_name in ("core", "family")
        }
        members = skew_join(sets, cores, {"set": "node"}, "left").withColumns(labels)
        members = workspace.store(members.withColumn("size", F.size("tokens")))
        workspace.release(core_candidates, core_sets, self.groups, self._prefixes)
        self._build_matrix(members)
        return cores

    def _describe(self, docs: DataFrame) -> DataFrame:
        similarity = self._similarity

        def summarize_sets(batch: pa.RecordBatch) -> list:
            sets = similarity.sets(batch["text"])
            prefix_lengths, min_overlaps = zip(
                *(similarity.screen(len(tokens)) for tokens in sets)
            )
            prefixes = [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
            keys = list(map(set_key, sets))
            sizes = list(map(len, sets))
            return [
                batch["doc_id"],
                batch["digest"],
                keys,
                sizes,
                prefixes,
                min_overlaps,
            ]

        texts = docs.select(
            "doc_id",
            digest("text").alias("digest"),
            coalesce_empty("text").alias("text"),
        )
        schema = "digest binary, key binary, size int, prefix array<long>, needed int"
        summaries = map_texts(
            texts, summarize_sets, f"doc_id {texts.dtypes[0][1]}, {schema}"
        )
        return summaries.filter(F.col("size") > 0)

    def _tokens(self, texts: DataFrame) -> DataFrame:
        similarity = self._similarity

        def tokenize(batch: pa.RecordBatch) -> list:
            sets = similarity.sets(batch["text"])
            families = [min_hash(tokens) ^ len(tokens).bit_length() for tokens in sets]
            return [batch["set"], batch["rows"], families, list(map(len, sets)), sets]

        schema = "set long, rows long, family long, size int, tokens array<long>"
        sets = map_texts(texts.select("set", "rows", "text"), tokenize, schema)
        return sets.withColumn("core", F.col("set"))

    def _rarest_tokens(self) -> DataFrame:
        """Return each set's prefix tokens, rarest first, excluding those unique to its group."""
        similarity = self._similarity
        group_tokens = self.groups.select("group", F.explode("union").alias("token"))
        token_counts = group_tokens.groupBy("token").count().filter(F.col("count") > 1)
        sorted_tokens = F.sort_array(F.collect_list(F.struct("token", "count"))).alias(
            "shared"
        )
        shared_by_group = (
            skew_join(group_tokens, token_counts, "token")
            .groupBy("group")
            .agg(sorted_tokens)
        )

        def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                rows = [
                    entry
                    for group, shared_tokens, members in zip(*batch.columns)
                    for entry in _prefixes(
                        group.as_py(), shared_tokens.values, members.values, similarity
                    )
                ]
                yield list(zip(*rows))

        return map_partitions(
            shared_by_group.join(self.groups.select("group", "members"), "group"),
            extract_prefixes,
            "token long, group long, set long, size long, reach long",
        )

    def _group_pairs(self, roots: DataFrame) -> DataFrame:
        """Return group pairs with sets that share a prefix token but are not connected in `roots`.

        The join goes through each token's components first, so it never generates pairs within one.
        """
        entries = skew_join(self._prefixes, roots, {"set": "node"}, "left")
        component_id = F.coalesce("root", -1 - F.col("group"))
        entries = self._space.store(
            entries.groupBy("token", component_id.alias("clan"), "group").agg(
                F.min("size").alias("size"), F.max("reach").alias("reach")
            )
        )
        # The smaller of two similar sets has a `reach` (maximum match size) of at least its size.
        index = entries.filter("reach >= size").toDF(
            "token", "met", "other", "least", "most"
        )
        component_bounds = index.groupBy("token", "met").agg(
            F.min("least").alias("least"), F.max("most").alias("most")
        )
        size_filter = "least <= reach AND size <= most"
        candidates = (
            skew_join(entries, component_bounds, "token")
            .filter("clan != met")
            .filter(size_filter)
        )
        pairs = skew_join(candidates.drop("least", "most"), index, ["token", "met"])
        return _normalize_pairs(pairs.filter(size_filter))

    def _with_known_roots(self, pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """Add a `known` column with the `roots` rows for the members of both groups in a pair."""
        members = self.groups.select("group", F.explode("members.set").alias("node"))
        grouped = members.join(roots, "node").groupBy("group")
        roots_by_group = grouped.agg(F.collect_list(F.struct("node", "root")))
        for side in ("group", "other"):
            pairs = skew_join(
                pairs, roots_by_group.toDF(side, f"of_{side}"), side, "left"
            )
        known_roots = F.flatten(F.array_compact(F.array("of_group", "of_other")))
        return pairs.select("group", "other", known_roots.alias("known"))

    def _open(self, pairs: DataFrame, within: bool) -> DataFrame:
        """Return each pair's `queries` that pass the overlap bound and the other group's `members`.

        Extra columns in `pairs` are preserved. With `within`, also pair each group with itself so
        that its own members are compared.
        """

        def passes_overlap_bound(query: Column) -> Column:
            max_overlap = F.size(F.array_intersect("union", query["tokens"])).cast(
                "long"
            )
            return 100 * max_overlap >= self._similarity.percent * F.size(
                query["tokens"]
            ).cast("long")

        members, unions = (
            self.groups.select("group", col_name) for col_name in ("members", "union")
        )
        joined = skew_join(
            skew_join(pairs, unions, {"other": "group"}), members, "group"
        )
        filtered_members = F.explode(
            F.array(F.filter("members", passes_overlap_bound))
        ).alias("queries")
        extra_cols = pairs.columns[2:]
        queries = joined.select("other", *extra_cols, filtered_members).filter(
            F.size("queries") > 0
        )
        candidates = skew_join(queries, members, {"other": "group"})
        candidates = candidates.select(
            "queries", "members", F.lit(False).alias("within"), *extra_cols
        )
        if not within:
            return candidates
        multi_member_groups = self.groups.filter(F.size("members") > 1)
        return candidates.union(
            multi_member_groups.select("members", "members", F.lit(True))
        )

    def _spanning_links(self, candidates: DataFrame) -> DataFrame:
        """Reduce each candidate row's matches to a sparse set of edges with the same connectivity.

        Sets are replaced by their `known` roots, so already connected sets produce no edge.
        """
        similarity = self._similarity

        def build_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                edges = set()
                for row, (queries, members, _, adjacency) in enumerate(
                    _compare_groups([batch], similarity)
                ):
                    if adjacency.any():
                        roots = _get_known_roots(batch, row)
                        set_ids = (
                            side.field("set").to_pylist() for side in (queries, members)
                        )
                        left, right = (
                            [roots.get(s, s) for s in side] for side in set_ids
                        )
                        edges.update(_build_star_edges(left, right, adjacency))
                yield list(zip(*sorted(edges)))

        return map_partitions(candidates, build_spanning_edges, "node long, root long")


def _representative_sort_key(doc_id: Column, text_digest: Column) -> Column:
    """Build the sort key used to select a component's representative."""
    return F.struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        text_digest.alias("digest"),
    )


def _index_distinct_sets(texts: DataFrame) -> DataFrame:
    """Assign an id to each distinct set. Sorting first keeps the ids stable across task retries."""
    sets = texts.groupBy("key", "size", "needed").agg(
        F.min(_representative_sort_key(F.col("doc_id"), F.col("digest"))).alias(
            "first"
        ),
        F.count("*").alias("rows"),
        F.first("prefix").alias("prefix"),
    )
    return sets.sortWithinPartitions("key").withColumn(
        "set", F.monotonically_increasing_id()
    )


def _filter_candidate_sets(sets: DataFrame) -> DataFrame:
    """Apply the prefix filter, counting unshared tokens to avoid joining on frequent ones."""
    unshared_counts = (
        sets.select("set", F.explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("sets"), F.min("set").alias("set"))
        .filter(F.col("sets") == 1)
        .groupBy("set")
        .count()
    )
    max_unshared = (F.size("prefix") - F.col("needed")).alias("spare")
    projected = sets.select("set", "rows", "first.digest", max_unshared)
    candidates = projected.join(unshared_counts, "set", "left").filter(
        or_zero("count") <= F.col("spare")
    )
    return candidates.select("set", "rows", "digest")


def _assign_groups(members: DataFrame) -> DataFrame:
    """Group sets with equal MinHash and similar size, hash-partitioning oversized families."""
    num_parts = F.ceil(
        F.greatest(F.count("*") / GROUP_SETS, F.sum("size") / GROUP_TOKENS)
    )
    large_families = (
        members.groupBy("family")
        .agg(num_parts.alias("parts"))
        .filter(F.col("parts") > 1)
    )
    return (
        skew_join(members, large_families, "family", "left")
        .groupBy("family", F.pmod(F.xxhash64("set"), F.col("parts")))
        .agg(
            F.min("set").alias("group"),
            F.collect_list(F.struct("set", "rows", "core", "tokens")).alias("members"),
        )
        .select("group", "family", "members")
        .withColumn("union", F.array_distinct(F.flatten("members.tokens")))
    )


def _find_core_sets(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the sets in each component guaranteed to be pairwise similar, with their `root`.

    The centroid holds the tokens found in a majority of the component's `sets`. Two sets share all
    centroid tokens except those missing from either. They are therefore similar if each would be
    similar to a set of its own size that is missing as many different centroid tokens.
    """
    member_tokens = members.select("root", "sets", F.explode("tokens").alias("token"))
    majority_tokens = (
        member_tokens.groupBy("root", "sets", "token")
        .count()
        .filter("2 * count > sets")
    )
    centroids = majority_tokens.groupBy("root").agg(
        F.collect_list("token").alias("centre")
    )
    centroid_overlap = F.size(F.array_intersect("tokens", "centre")).cast("long")
    min_overlap = 2 * centroid_overlap - F.size("centre")
    size = F.size("tokens").cast("long")
    is_core = 100 * min_overlap >= similarity.percent * (2 * size - min_overlap)
    return skew_join(members, centroids, "root").filter(is_core).select("set", "root")


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(F.col("group") != F.col("other"))
        .select(
            F.greatest("group", "other").alias("group"),
            F.least("group", "other").alias("other"),
        )
        .distinct()
    )


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root, if it has one."""
    joined = skew_join(df, roots.toDF("known", "label"), {node_col: "known"}, "left")
    return joined.withColumn(node_col, F.coalesce("label", node_col)).drop("label")


def _get_known_roots(batch: pa.RecordBatch, row: int) -> dict[int, int]:
    if "known" not in batch.column_names:
        return {}
    return dict(
        zip(*(field.to_pylist() for field in batch["known"][row].values.flatten()))
    )


def _get_token_arrays(members: pa.StructArray) -> list[np.ndarray]:
    return [tokens.values.to_numpy() for tokens in members.field("tokens")]


def _prefixes(
    group: int,
    shared_tokens: pa.StructArray,
    members: pa.StructArray,
    similarity: JaccardSimilarity,
) -> Iterator[tuple]:
    sorted_tokens, counts = (
        shared_tokens.field(name).to_numpy() for name in ("token", "count")
    )
    for set_id, tokens in zip(
        members.field("set").to_pylist(), _get_token_arrays(members)
    ):
        size = len(tokens)
        indices = np.searchsorted(sorted_tokens[:-1], tokens)
        frequencies = np.where(sorted_tokens[indices] == tokens, counts[indices], 1)
        prefix_indices = np.argsort(frequencies, kind="stable")[
            : similarity.probe_length(size)
        ]
        num_unshared = int((frequencies == 1).sum())
        for rank, token in enumerate(
            tokens[prefix_indices[num_unshared:]].tolist(), num_unshared
        ):
            yield token, group, set_id, size, similarity.reach(size, rank)


def _compare_groups(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    for batch in batches:
        for queries, members, within in zip(
            batch["queries"], batch["members"], batch["within"]
        ):
            adjacency = similarity.links(
                _get_token_arrays(queries.values), _get_token_arrays(members.values)
            )
            yield queries.values, members.values, within.as_py(), adjacency


def _build_star_edges(
    left: list[int], right: list[int], adjacency: np.ndarray
) -> set[tuple[int, int]]:
    """Link each node of a small bipartite graph to its component's minimum, omitting self-loops."""
    sentinel = np.iinfo(np.int64).max
    left_labels = np.array(left)
    right_labels = np.array(right)
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], sentinel).min(axis=0),
        )
        new_left_labels = np.minimum(
            left_labels, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_labels, left_labels):
            node_roots = zip(
                left + right, new_left_labels.tolist() + right_labels.tolist()
            )
            return {(node, root) for node, root in node_roots if node != root}
        left_labels = new_left_labels
