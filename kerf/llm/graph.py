"""Connected components for grouping duplicates."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.frames import Lookup

EDGES_PER_TASK = 500_000


def connected_components(edges: Lookup, task_edges: int = EDGES_PER_TASK) -> Lookup:
    """Map each node (`key`) of the `a`-`b` edge list to its component's representative (`component`).

    In each iteration, tasks compute the components of their own partition in memory and propose the
    member with the lowest hash as each node's label. Each node takes its lowest-hash candidate, and
    edges that become self-loops are dropped. Reseeding the hash every iteration contracts any graph
    by a constant factor on average, until it fits in a single task. Edges are partitioned by both
    endpoints, so high-degree nodes do not cause skew.
    """
    key_type = edges.rows.schema["a"].dataType.simpleString()
    schema = f"key {key_type}, component {key_type}, rank long"
    labels = None
    min_rank_label = F.min(F.struct("rank", "component"))["component"].alias(
        "component"
    )
    for seed in count():
        ranked_df = edges.rows.withColumns(
            {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        num_partitions = -(-edges.count // task_edges)
        if num_partitions > 1:
            candidates_df = ranked_df.repartition(num_partitions, "a", "b").mapInArrow(
                _label_local_components, schema
            )
            label_map = Lookup.of(candidates_df.groupBy("key").agg(min_rank_label))
        else:
            label_map = Lookup.of(
                ranked_df.coalesce(1)
                .mapInArrow(_label_local_components, schema)
                .drop("rank")
            )
        labels = (
            Lookup.of(_relabel_nodes(labels.rows, "component", label_map))
            if labels
            else label_map
        )
        if num_partitions <= 1:
            return labels
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges.rows, "a", label_map), "b", label_map)
        )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(batches)):
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in edge_batches]
    )
    ranks = np.concatenate(
        [batch[f"{endpoint}_rank"] for endpoint in "ab" for batch in edge_batches]
    )
    rank_order = np.argsort(ranks)
    nodes = pc.dictionary_encode(endpoints.take(rank_order))
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[rank_order] = nodes.indices
    node_ranks = np.empty(len(nodes.dictionary), np.int64)
    node_ranks[node_ids] = ranks
    roots = find_component_roots(len(node_ranks), *np.split(node_ids, 2))
    keys = nodes.dictionary
    yield pa.record_batch(
        {"key": keys, "component": keys.take(roots), "rank": node_ranks[roots]}
    )


def _relabel_nodes(df: DataFrame, column: str, label_map: Lookup) -> DataFrame:
    joined_df = label_map.named(column, "renamed").join_to(df, column, how="left")
    return joined_df.withColumn(column, F.coalesce("renamed", column)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> Lookup:
    ordered_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return Lookup.of(ordered_df.filter(F.col("a") != F.col("b")).distinct())
