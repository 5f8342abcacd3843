"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each `node` with the representative of its component in the graph of `a`-`b` edges.

    Each iteration relabels every node to whichever of itself and its neighbours has the smallest
    hash, then drops the resulting self-loops. Reseeding the hash each iteration shrinks any graph by
    a constant factor on average, so even a long chain converges in O(log n) iterations.
    """
    edges = _normalize_edges(edges)
    for seed in count():
        if edges.isEmpty():
            return nodes
        a, b = (
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("best")
        )
        node_mapping = materialize(
            candidates.groupBy("node").agg(F.min("best")["node"].alias("renamed"))
        )
        nodes = _relabel_nodes(nodes, "node", node_mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", node_mapping), "b", node_mapping)
        )


def _relabel_nodes(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, node_mapping.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn(node_col, F.coalesce("renamed", node_col)).drop("renamed")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
