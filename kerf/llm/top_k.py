"""Exact top-k inner product search over sharded ball trees."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.llm.arrays import to_matrix
from kerf.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from kerf.llm.frames import store
from kerf.llm.vectors import vector_key

QUERY_KEY = ["query_id", "variant"]
COGROUP_KEY = ["shard", "block"]
ROUND_GROWTH_FACTOR = 16
MAX_SQUARED_NORM = 9e18


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning settings for the search. They do not affect the result.

    Attributes:
        shard_values: Average number of vector components per ball tree.
        block_queries: Average number of queries run against a tree at once.
        leaf_rows: Maximum number of vectors per leaf.
    """

    shard_values: int = 1 << 20
    block_queries: int = 4096
    leaf_rows: int = 128


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the `k` highest inner products for each query as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and an integer `embedding`, e.g. from `vectors.quantize`. Ties go to
    the smaller id, and a query never matches its own id. Shards are searched in rounds of increasing
    size. Each query's current k-th best score is the initial pruning threshold for the next round.

    A row is skipped if its id, vector or any component is null, or if the vector's squared norm
    exceeds 9e18, where scores could overflow. Shorter vectors are zero-padded. Duplicate candidates
    each get a rank; duplicate queries are deduplicated, and different vectors with the same query id
    are searched separately. Other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = store(
        _filter_valid_vectors(vectors).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    queries = store(
        queries.withColumn("variant", vector_key("embedding")).dropDuplicates(QUERY_KEY)
    )
    num_values = vectors.agg(F.sum(F.size("embedding") + 1)).first()[0] or 1
    num_shards = -(-num_values // config.shard_values)
    num_blocks = 1 + queries.count() // config.block_queries
    vectors = vectors.select(
        "vec_id",
        "embedding",
        F.pmod(F.hash("row_no"), F.lit(num_shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
    )
    queries = queries.withColumn("block", F.pmod(F.hash(*QUERY_KEY), F.lit(num_blocks)))

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, config.leaf_rows)

    schema = "query_id long, variant binary, vec_id long, score long"
    rank = F.row_number().over(
        Window.partitionBy(*QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    )
    top_matches = queries.sparkSession.createDataFrame(
        [], f"{schema}, rank int"
    ).filter(F.lit(False))
    first_shard = 0
    while first_shard < num_shards:
        last_shard = min(ROUND_GROWTH_FACTOR * first_shard, num_shards - 1)
        thresholds = top_matches.filter(F.col("rank") == k).select(
            *QUERY_KEY, F.col("score").alias("floor")
        )
        round_shards = F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
        query_side = queries.join(thresholds, QUERY_KEY, "left").withColumn(
            "shard", round_shards
        )
        vector_side = vectors.filter(F.col("shard").between(first_shard, last_shard))
        num_tasks = (last_shard - first_shard + 1) * num_blocks
        query_side, vector_side = (
            df.repartition(num_tasks, *COGROUP_KEY).groupBy(*COGROUP_KEY)
            for df in (query_side, vector_side)
        )
        candidates = (
            query_side.cogroup(vector_side)
            .applyInArrow(search_cogroup, schema)
            .union(top_matches.drop("rank"))
        )
        top_matches = store(
            candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
        )
        first_shard = last_shard + 1
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    if df.schema["embedding"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("Exact search needs integer vectors; quantize them first")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = F.isnotnull("vec_id") & (squared_norm <= MAX_SQUARED_NORM)
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (block, shard)
    )
    queries, vectors = (
        to_matrix(table["embedding"], dim, np.int64) for table in (block, shard)
    )
    thresholds = pc.fill_null(block["floor"], NO_SCORE).to_numpy()
    search = TopKSearch(queries, block["query_id"].to_numpy(), thresholds, k)
    if len(queries) and len(vectors):
        tree = BallTreeNode.around(vectors, np.arange(len(vectors)), leaf_rows)
        search.run(tree, vectors, shard["vec_id"].to_numpy())
    is_match = search.scores > NO_SCORE
    keys = block.select(QUERY_KEY).take(np.nonzero(is_match)[0])
    return keys.append_column("vec_id", [search.matches[is_match]]).append_column(
        "score", [search.scores[is_match]]
    )
