"""Connected components for grouping transitively linked rows."""

from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join_all, estimate_size_in_bytes
from tillhouse.sources.scratch import materialize

# Number of Arrow batches that a task processes as one chunk, which is a million edges by default.
BATCHES_AT_ONCE = 100
# Minimum bytes of materialized edges per task. Larger partitions need fewer iterations to converge.
_BYTES_PER_TASK = 4 << 20


def _apply_labels(rows: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node id in each of ``columns`` with its label, if it has one."""
    lookups = {column: labels.toDF(column, f"{column}_label") for column in columns}
    select_exprs = (
        f"coalesce({name}_label, {name}) AS {name}" if name in columns else name
        for name in rows.columns
    )
    return lookup_join_all(rows, lookups, "left").selectExpr(*select_exprs)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_min_rank_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its lowest-ranked reachable node (``choice``, ``rank``) in each chunk of edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            ranks = np.concatenate([rank_a, rank_b])[first_indices]
            by_rank = np.argsort(ranks)
            nodes = nodes[by_rank]
            ranks = ranks[by_rank]
            endpoints = np.argsort(by_rank)[endpoints].reshape(2, -1)

            # Union-find: link each root to its lowest adjacent root, then compress paths by pointer jumping.
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "choice": nodes[root], "rank": ranks[root]}
            )

    coalesced = edges.coalesce(estimate_size_in_bytes(edges) // _BYTES_PER_TASK + 1)
    ranked = coalesced.selectExpr(
        "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
    )
    return ranked.mapInArrow(
        find_local_roots, "node bigint, choice bigint, rank bigint"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each 64-bit ``node`` that an edge ``(a, b)`` connects to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration ranks nodes by a newly seeded hash and merges each into the lowest-ranked node reachable
    within any task, which covers at least its direct neighbours. The graph therefore shrinks by a constant factor
    per iteration, even for one long chain, and a node's neighbours never have to be collected in one partition.
    """
    label_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        candidates = _select_min_rank_nodes(edges, seed=len(label_mappings))
        label_mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.expr("min_by(choice, rank) AS label"))
            )
        )
        edges = _normalize_edges(_apply_labels(edges, label_mappings[-1], "a", "b"))

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = materialize(_apply_labels(mapping, labels, "label"))
    return labels


def group_by_shared_tokens(
    rows: DataFrame, key: str, tokens: Mapping[str, Column]
) -> DataFrame:
    """Return each row's unique ``key`` and its ``group``, linking rows that share a non-null value for any token.

    Rows that share a token are linked to their minimum key rather than pairwise, and a row adds an edge to the
    graph only if its tokens map to different keys.
    """
    row_tokens = materialize(
        rows.select(key, *(token.alias(name) for name, token in tokens.items()))
    )
    min_keys_by_token = {
        name: row_tokens.filter(f"{name} IS NOT NULL")
        .groupBy(name)
        .agg(F.expr(f"min({key}) AS {name}_leader"))
        for name in tokens
    }
    min_key_columns = ", ".join(f"{name}_leader" for name in tokens)
    select_exprs = (
        key,
        f"least({key}, {min_key_columns}) AS group",
        f"array({min_key_columns}) AS leaders",
    )
    initial_groups = materialize(
        lookup_join_all(row_tokens, min_keys_by_token, "left").selectExpr(*select_exprs)
    )
    components = connected_components(
        initial_groups.selectExpr("group AS a", "explode(leaders) AS b")
    )
    return _apply_labels(initial_groups.select(key, "group"), components, "group")
