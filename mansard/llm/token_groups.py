"""Token-group matrix similarity join: group sets, prune queries by upper bound, and verify pairs.

A set is a row of ``id``, ``copies`` (the number of documents it represents), ``size`` and
``tokens``. ``tokens`` holds only the tokens shared with other documents, in a global order with the
rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import to_list_array
from mansard.llm.components import connected_components
from mansard.operators.skew import salted_join
from mansard.scratch import replace_staged, stage

# Target number of tokens per group, which caps a group at roughly 512 members.
GROUP_TOKENS = 1 << 17
_LEAST_WEIGHT = 256
# A token is hot if it is a prefix token of more than this many groups.
_CROWD = 16

_MATRIX_COLUMNS = 4096
_FOREST = pa.schema({"id": pa.int64(), "root": pa.int64(), "links": pa.int64()})


def link_sets(
    sets: DataFrame, percent: int, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Return a spanning forest of the similarity graph as ``id, root, links``.

    Each row is an edge from ``id`` to ``root``, and an id may have several rows. Their ``links`` sum
    to the number of documents linked to one copy of the set. Sets without links are omitted.
    """
    groups = stage(_group_sets(_with_null_cluster(sets), percent, group_tokens))
    return _compare(groups, _candidate_group_pairs(groups), percent, within=F.lit(True))


def connect_sets(
    sets: DataFrame, percent: int, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Return a forest with the same ids and components as ``link_sets``, but with null ``links``.

    Counting requires every link, which is quadratic in the size of a near-duplicate family. Finding
    components does not: when many groups share a token, each is first compared only with the
    largest. The sets connected this way form a ``cluster`` that needs no further internal
    comparisons, leaving only groups that are unclustered or in different clusters to compare.
    """
    groups = stage(_group_sets(_with_null_cluster(sets), percent, group_tokens))
    hub_edges = _compare(groups, _hub_group_pairs(groups), percent, within=F.lit(False))
    members = connected_components(hub_edges.select("id", "root")).toDF("id", "cluster")
    clusters = members.union(members.select("cluster", "cluster").distinct())
    if not members.isEmpty():
        groups = replace_staged(
            _group_sets(sets.join(clusters, "id", "left"), percent, group_tokens),
            groups,
        )

    remaining_edges = _compare(
        groups, _cross_cluster_group_pairs(groups), percent, within=F.isnull("cluster")
    )
    return (
        remaining_edges.select("id", "root")
        .union(clusters)
        .withColumn("links", F.lit(None).cast("long"))
    )


def _compare(
    groups: DataFrame, pairs: DataFrame, percent: int, within: Column
) -> DataFrame:
    """Return the forest of links across group ``pairs`` and inside groups matching ``within``."""
    queries = groups.select(
        F.col("group").alias("asking"), F.col("members").alias("queries")
    )
    unions = groups.select("group", "union", "least_private")
    join_on_group = partial(salted_join, on=["group"], at_most=groups)

    candidates = join_on_group(stage(pairs), unions, spread_by=["asking"]).join(
        queries, "asking"
    )
    schema = candidates.select("group", "queries").schema
    qualifying = stage(
        candidates.mapInArrow(
            partial(_filter_by_similarity_bound, percent=percent), schema
        )
    )
    to_verify = join_on_group(
        qualifying, groups.select("group", "members"), spread_by=["queries"]
    )

    # Every set passes the bound for its own group. Null queries mark this self-comparison.
    to_verify = to_verify.unionByName(
        groups.filter(within).select("group", "members"), True
    )
    return to_verify.mapInArrow(
        partial(_verify_group_pairs, percent=percent), "id long, root long, links long"
    )


def _with_null_cluster(sets: DataFrame) -> DataFrame:
    return sets.withColumn("cluster", F.lit(None).cast("long"))


def _group_sets(sets: DataFrame, percent: int, group_tokens: int) -> DataFrame:
    """Group sets by ``cluster``, falling back to their minimum token.

    As in MinHash, two sets share that token with probability equal to their similarity. A family
    that is too large for one group is hash-partitioned into several.
    """
    family = F.coalesce("cluster", F.array_min("tokens")).alias("family")
    sets = sets.select("id", "copies", "size", "tokens", "cluster", family)
    sets = stage(
        sets.withColumn("weight", F.greatest(F.size("tokens"), F.lit(_LEAST_WEIGHT)))
    )
    families = sets.groupBy("family").agg(
        F.ceil(F.sum("weight") / group_tokens).alias("parts")
    )
    large_families = stage(families.filter(F.col("parts") > 1))
    bucket = F.pmod(F.xxhash64("id"), "parts")
    groups = (
        salted_join(sets, large_families, ["family"], "left", spread_by=["id"])
        .groupBy("cluster", "family", bucket)
        .agg(
            F.min("id").alias("group"),
            F.count("*").alias("n_members"),
            F.collect_list(F.struct("id", "copies", "size", "tokens")).alias("members"),
            F.collect_list(_prefix_tokens(percent)).alias("rarest"),
            F.min(F.col("size") - F.size("tokens")).alias("least_private"),
        )
    )
    return groups.select(
        "group",
        "cluster",
        "n_members",
        "members",
        "least_private",
        F.array_distinct(F.flatten("members.tokens")).alias("union"),
        F.array_distinct(F.flatten("rarest")).alias("rarest"),
    )


def _prefix_tokens(percent: int) -> Column:
    """Return a token prefix long enough that the prefixes of two linked sets always overlap."""
    min_overlap = F.floor((F.col("size") * percent + 99) / 100)
    return F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))


def _candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the pairs of groups that share a prefix token, as ``asking, group``."""
    token_index = groups.select("group", F.explode("rarest").alias("token"))
    pairs = token_index.withColumnRenamed("group", "asking").join(token_index, "token")
    return (
        pairs.filter(F.col("asking") > F.col("group"))
        .select("asking", "group")
        .distinct()
    )


def _hub_group_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group that has hot tokens (``asking``) with the largest ``group`` sharing one."""
    token_index = groups.select(
        "group", "n_members", F.explode("rarest").alias("token")
    )
    largest_group = F.max(F.struct("n_members", "group")).alias("hub")
    token_stats = token_index.groupBy("token").agg(
        largest_group, F.count("*").alias("n_groups")
    )
    hot_tokens = stage(token_stats.filter(F.col("n_groups") > _CROWD))
    hubs = salted_join(token_index, hot_tokens, ["token"], spread_by=["group"])
    pairs = hubs.groupBy(F.col("group").alias("asking")).agg(
        F.max("hub")["group"].alias("group")
    )
    return pairs.filter(F.col("asking") != F.col("group"))


def _cross_cluster_group_pairs(groups: DataFrame) -> DataFrame:
    """Return ``_candidate_group_pairs`` without ever generating the intra-cluster pairs.

    Tokens are joined first to the clusters that contain them, and only then to their groups. An
    unclustered group counts as its own cluster and goes on the query side, as it tends to be small.
    """
    cluster_key = F.struct(F.isnull("cluster"), F.coalesce("cluster", "group")).alias(
        "side"
    )
    token_index = groups.select(
        "group", cluster_key, F.explode("rarest").alias("token")
    )
    cluster_tokens = token_index.select("side", "token").distinct()
    candidates = token_index.toDF("asking", "own_side", "token").join(
        cluster_tokens, "token"
    )
    pairs = candidates.filter(F.col("own_side") > F.col("side")).join(
        token_index, ["side", "token"]
    )
    return pairs.select("asking", "group").distinct()


@dataclass(frozen=True)
class _Members:
    """Sets stored as flat arrays. ``owner`` holds the set index of each entry in ``tokens``."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListScalar) -> "_Members":
        ids, copies, sizes, tokens = sets.values.flatten()
        columns = ids, copies, sizes, tokens.flatten(), tokens.value_parent_indices()
        return cls(*(column.to_numpy() for column in columns))

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Build the binary set-by-token incidence matrix. ``tokens`` must be sorted."""
        col_idx = np.minimum(np.searchsorted(tokens, self.tokens), len(tokens) - 1)
        is_present = tokens[col_idx] == self.tokens
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[self.owner[is_present], col_idx[is_present]] = 1
        return matrix


def _filter_by_similarity_bound(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """For each group, keep the queries whose Jaccard upper bound meets the threshold.

    No member overlaps a query more than the group's token union does, and a member's unshared
    tokens always add to the Jaccard denominator.
    """
    for batch in batches:
        for row in batch.to_struct_array():
            queries = _Members.of(row["queries"])
            in_union = np.isin(queries.tokens, row["union"].values.to_numpy())
            overlap = np.bincount(queries.owner[in_union], minlength=len(queries.ids))
            meets_threshold = 100 * overlap >= percent * (
                queries.sizes + row["least_private"].as_py()
            )
            if meets_threshold.any():
                qualifying = row["queries"].values.filter(meets_threshold)
                query_list = to_list_array(qualifying, [len(qualifying)]).cast(
                    row["queries"].type
                )
                yield pa.record_batch({"group": [row["group"]], "queries": query_list})


def _verify_group_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for queries, group in zip(batch["queries"], batch["members"]):
            members = _Members.of(group)
            forests += _build_spanning_forest(
                _Members.of(queries) if queries.is_valid else members, members, percent
            )
        edges = np.concatenate(forests, axis=1)
        yield pa.record_batch(list(edges[:, edges[2] > 0]), _FOREST)


def _build_spanning_forest(
    queries: _Members, members: _Members, percent: int
) -> list[np.ndarray]:
    """Return ids, roots and link counts for both sides, or for one side in a self-comparison."""
    shared_tokens = np.intersect1d(queries.tokens, members.tokens)
    overlap = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    for start in range(0, len(shared_tokens), _MATRIX_COLUMNS):
        tokens = shared_tokens[start : start + _MATRIX_COLUMNS]
        overlap += (queries.matrix(tokens) @ members.matrix(tokens).T).astype(np.int64)
    adjacency = 100 * overlap >= percent * (
        queries.sizes[:, None] + members.sizes - overlap
    )

    query_roots, member_roots = _propagate_min_ids(adjacency, queries.ids, members.ids)
    link_counts = adjacency @ members.copies
    if queries is members:
        return [
            np.stack([queries.ids, query_roots, link_counts - adjacency.diagonal()])
        ]
    return [
        np.stack([queries.ids, query_roots, link_counts]),
        np.stack([members.ids, member_roots, queries.copies @ adjacency]),
    ]


def _propagate_min_ids(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum id along the edges until convergence."""
    row_idx, col_idx = np.nonzero(adjacency | (rows[:, None] == columns))
    rows, columns = rows.copy(), columns.copy()
    while (rows[row_idx] != columns[col_idx]).any():
        np.minimum.at(rows, row_idx, columns[col_idx])
        np.minimum.at(columns, col_idx, rows[row_idx])
    return rows, columns
