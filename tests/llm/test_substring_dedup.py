"""Test external suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerf.llm import queries
from kerf.llm.induced_sort import sorted_suffixes
from kerf.llm.spill import SpillManager
from kerf.llm.substring_dedup import ShardingConfig, remove_repeats
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import read_input, tuples


def find_duplicates_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if substring_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, "u1")[~duplicate_mask].tobytes(),
            )
        )
    return results


@settings(max_examples=60, deadline=None)
@given(
    unit=st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=40),
    repeats=st.integers(1, 4),
    cap=st.sampled_from([1, 5, 1000]),
    block=st.sampled_from([2, 9, 1000]),
    memory=st.sampled_from([100, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, unit, repeats, cap, block, memory
):
    text = bytes(unit * repeats)
    with SpillManager(tmp_path_factory.getbasetemp().as_uri(), block, memory) as spill:
        positions, lcp = map(
            np.concatenate, zip(*sorted_suffixes(np.frombuffer(text, "u1"), cap, spill))
        )
    suffixes = sorted((text[i:] for i in range(len(text))), reverse=True)
    assert [text[i:] for i in positions] == suffixes
    assert lcp.tolist() == [
        min(cap, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_peak_sort_memory_is_below_suffix_array_size(tmp_path):
    text = random_text(1, 60_000).encode()
    tracemalloc.start()
    with SpillManager(tmp_path.as_uri(), block=2048, memory=100_000) as spill:
        count, previous = 0, b"\xff"
        for positions, _ in sorted_suffixes(np.frombuffer(text, "u1"), 50, spill):
            first, last = (text[i : i + 60] for i in positions[[0, -1]])
            assert previous >= first >= last
            count, previous = count + len(positions), last
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text)
    assert peak_bytes < 6 * len(text)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(
            shard_bytes=3000, max_anchor_pieces=20, block=256, queue_bytes=2000
        ),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, sharding):
    rng = random.Random(1)
    passage = random_text(2, 30)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "a" * 39,
            "b" * 40,
            "c" * 41,
            "ab" * 900,
            "é€" * 30,
        ),
        *(
            passage,
            passage[:39] + "#",
            "#" + passage[5:45],
            passage[50:75],
            passage[75:100],
        ),
        random_text(3, 10) + "|" + random_text(4, 3000) + random_text(3, 10),
        *(
            random_text(i, 4)
            + passage[100 : rng.randint(130, 150)]
            + random_text(-i, 4)
            for i in range(10, 60)
        ),
        *[random_text(5, 12)] * 2,
    ]
    ids = [None, *range(1, len(texts) - 2), 999, 999]
    actual = remove_repeats(
        with_conflicting_columns(documents(spark, texts, ids)), 40, sharding
    ).collect()
    expected = dict(zip(ids, find_duplicates_brute_force(texts, 40)))
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    for row in actual:
        assert ([tuple(span) for span in row.removed], row.remainder) == expected[
            row.doc_id
        ]
        assert row.key == row["a.b"] == "mine"


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    docs = read_input(data_dir / "sf0.001", "documents")
    expected = []
    for doc, (spans, remainder) in zip(
        docs, find_duplicates_brute_force([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(remainder),
                len(spans),
                hashlib.sha256(remainder).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert tuples(
        queries.repeated_substrings(spark, str(data_dir / "sf0.001"))
    ) == sorted(expected)
