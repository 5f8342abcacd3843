"""Test top-k search and embedding deduplication against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from kerf.llm import embedding_dedup, queries, sql, top_k
from kerf.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from tests.llm.corpus import find_connected_components, run_sql, write_table
from tests.support import assert_same_rows, tuples

VECTOR_TYPE = pa.list_(pa.float32())


def make_clustered_vectors(count: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(20, dim))[rng.integers(0, 20, count)] + noise * rng.normal(
        size=(count, dim)
    )


@pytest.fixture(scope="module")
def odd_vectors(tmp_path_factory) -> str:
    vectors = make_clustered_vectors(300, 12, 0.4).tolist()
    vectors[50], vectors[100], vectors[150] = None, [0.0] * 12, [None] + vectors[1][1:]
    vectors[3], vectors[4] = [float("nan")] * 12, [float("-inf")] + vectors[1][1:]
    vectors[190:210] = [vectors[0]] * 20
    return write_table(
        tmp_path_factory.mktemp("vectors"),
        "embeddings",
        vec_id=range(300),
        embedding=pa.array(vectors, VECTOR_TYPE),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.duplicate_embeddings, sql.DUPLICATE_EMBEDDINGS),
    ],
    ids=["search", "dedup"],
)
def test_query_matches_all_pairs_and_handles_empty_table(
    spark, odd_vectors, tmp_path, query, statement
):
    assert_same_rows(query(spark, odd_vectors), run_sql(odd_vectors, statement))
    empty_table_dir = write_table(
        tmp_path,
        "embeddings",
        vec_id=pa.array([], pa.int64()),
        embedding=pa.array([], VECTOR_TYPE),
    )
    assert query(spark, empty_table_dir).collect() == []


def test_search_is_exact_across_batches_with_ties_and_large_or_ragged_vectors(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist()))
    rows += [
        (200, [2**30, 1]),
        (201, [2**30, 2]),
        (202, [2**30, 3]),
        (203, []),
        (201, [2**30, 2]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9]), (300, [2**40])], "vec_id long, embedding array<long>"
    )
    expected = []
    for query_id, query in dict(rows).items():
        scored = sorted(
            (-sum(x * y for x, y in zip(query, candidate)), i)
            for i, candidate in rows
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:3], 1)
        ]
    assert (
        tuples(top_k.top_k(vectors_df, vectors_df, 3, top_k.SearchConfig(300, 150, 8)))
        == expected
    )


def test_ball_tree_prunes_and_shared_lower_bound_improves_pruning():
    vectors = np.rint(100 * make_clustered_vectors(4000, 6, 0.1)).astype(np.int64)
    ids = np.arange(len(vectors))
    tree = BallTreeNode.around(vectors, ids, 16)
    baseline_search = TopKSearch(vectors[:1], ids[:1], np.array([NO_SCORE]), 5)
    baseline_search.run(tree, vectors, ids)
    bounded_search = TopKSearch(
        vectors[:1], ids[:1], baseline_search.scores[:, 0] + 1, 5
    )
    bounded_search.run(tree, vectors, ids)
    assert (
        baseline_search.scores[0].tolist()
        == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    )
    assert bounded_search.compared < baseline_search.compared < len(vectors) / 5


def test_counts_each_edge_once_across_cells_and_tiles(spark):
    matrix = np.vstack(
        (
            make_clustered_vectors(400, 20, 0.33),
            1 + 0.001 * make_clustered_vectors(150, 20, 1),
            np.eye(20)[[0, 0, 0]],
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        len(matrix), np.argwhere(adjacency).tolist()
    )
    ids = [*range(551), 550, None]
    expected = [
        (ids[i], adjacency[i].sum() - 1, component_ids[i], component_ids[i] == ids[i])
        for i in range(len(matrix))
    ]
    embeddings = [*matrix[:550].tolist(), [1e300], [1e300], [1e-300, 0.0]]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings})
    )
    layout = embedding_dedup.JoinLayout(block_width=4, cell_values=500)
    assert (
        tuples(embedding_dedup.group_similar_embeddings(vectors_df, layout=layout))
        == expected
    )
