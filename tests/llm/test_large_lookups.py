"""Tests that shuffle joins return the same rows when lookup tables are too large to broadcast."""

import pytest

from kerf.distributed.skew import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from kerf.llm.line_dedup import dedup_lines
from kerf.llm.minhash import drop_near_duplicates
from kerf.llm.substring_dedup import remove_repeats
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import tuples


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (dedup_lines, "text"),
        (drop_near_duplicates, "text"),
        (remove_repeats, "remainder"),
    ],
)
def test_salted_joins_match_broadcast_joins(spark, configure, operator, result):
    duplicate_texts = [random_text(1, 90)] * 30 + [
        random_text(1, 90) + "!",
        random_text(1, 93),
        None,
        "",
    ]
    overlapping_texts = [
        f"{random_text(n, 40)}\n{random_text(2, 80)}" for n in range(3, 30)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, duplicate_texts + overlapping_texts)
    )
    expected = tuples(operator(docs_df), "doc_id", result)
    configure(
        {
            MAX_BROADCAST_BYTES_KEY: 0,
            MAX_GROUP_ROWS_KEY: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert tuples(operator(docs_df), "doc_id", result) == expected
