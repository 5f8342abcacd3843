"""Tests for MinHash near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa

from kerf.llm import queries, sql
from kerf.llm.frames import Lookup
from kerf.llm.graph import connected_components
from kerf.llm.minhash import (
    MinHashConfig,
    OnePermutationHasher,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    find_connected_components,
    random_text,
    run_sql,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, read_input, tuples


def replace_random_words(text: str, seed: int, count: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(count):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_densified_signatures_estimate_jaccard_for_sets_smaller_than_bin_count():
    hasher = OnePermutationHasher(256)
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 20, np.uint64)
        left, right = (
            hasher.signature(np.sort(subset)) for subset in (hashes[:16], hashes[4:])
        )
        estimates.append((left == right).mean())
    assert abs(np.mean(estimates) - 12 / 20) < 0.02


def test_query_matches_all_pairs(spark, data_dir, tmp_path):
    words = random_text(1, 22).split()
    texts = [doc["text"] for doc in read_input(data_dir / "sf0.001", "documents")]
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "One\x0btwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    # Sharing 17 of 20 shingles is exactly at the similarity threshold; 16 of 20 is below it.
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts += [random_text(2, 8000), replace_random_words(random_text(2, 8000), 1, 100)]
    folder = write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    assert_same_rows(
        queries.near_duplicates(spark, folder), run_sql(folder, sql.NEAR_DUPLICATES)
    )


def test_keeps_one_row_per_component_when_bucket_representatives_are_dissimilar(spark):
    texts = [
        replace_random_words(random_text(1, 150), seed, 2 + seed % 3)
        for seed in range(80)
    ]
    texts += [
        " ".join(random_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    shingles = [set(zip(*(text.split()[i:] for i in range(5)))) for text in texts]
    edges = [
        (i, j)
        for i, a in enumerate(shingles)
        for j, b in enumerate(shingles[:i])
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    expected = [
        (i, texts[i]) for i in sorted(set(find_connected_components(len(texts), edges)))
    ]

    edge_case_rows = [
        (500, "twice"),
        (500, "twice"),
        (500, "TWICE"),
        (501, None),
        (501, None),
        (None, texts[0]),
        (None, "no id"),
    ]
    ids, all_texts = zip(*enumerate(texts), *edge_case_rows)
    docs_df = with_conflicting_columns(documents(spark, all_texts, ids))
    deduped_df = drop_near_duplicates(docs_df, MinHashConfig(tile_documents=16))
    assert deduped_df.columns == docs_df.columns
    actual = [
        (doc_id, text and text.lower())
        for doc_id, text in tuples(deduped_df, "doc_id", "text")
    ]
    assert actual == [
        *expected,
        (500, "twice"),
        (501, None),
        (501, None),
        (None, "no id"),
    ]


def test_documents_with_shared_boilerplate_are_grouped_only_if_near_duplicates(spark):
    texts = [f"{random_text(1, 100)} {random_text(n, 30)}" for n in range(2, 1500)]
    texts += [f"{texts[700]} and more", replace_random_words(texts[900], 1, 2)]
    groups_df = group_near_duplicates(
        documents(spark, texts), MinHashConfig(tile_documents=64)
    )
    assert tuples(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
        (1498, 700),
        (1499, 900),
    ]


def test_connected_components_of_graph_too_large_for_one_task(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 160)),
        (200, 201),
        (7, 7),
    ]
    table = pa.table(dict(zip("ab", zip(*edges))))
    actual = dict(
        tuples(
            connected_components(
                Lookup.of(spark.createDataFrame(table)), task_edges=40
            ).rows
        )
    )
    expected = find_connected_components(202, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert (
        len({(component, expected[node]) for node, component in actual.items()})
        == len(set(actual.values()))
        == 3
    )
