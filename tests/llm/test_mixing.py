"""Tests for raking to target proportions against hand-computed marginals."""

import random

import pytest

from kerf.distributed.skew import MAX_BROADCAST_BYTES_KEY
from kerf.llm.mixing import Temperature, sample_mixture, with_topic_and_size
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import tuples

DOCS_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, n_tokens long"
)


def test_probabilities_and_sample_match_all_target_marginals(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, None, source, lang, rng.choice("xxy"), rng.randint(1, 200))
        )
    targets = {
        "topic": Temperature(1),
        "lang": {"en": 1, "de": 1},
        "source": Temperature(2),
    }
    mixture_pdf = (
        sample_mixture(
            spark.createDataFrame(rows, DOCS_SCHEMA), targets, keep_share=0.3
        )
        .toArrow()
        .to_pandas()
        .fillna({"source": "-"})
    )
    token_budget = 0.3 * mixture_pdf.n_tokens.sum()
    for dimension, exponent in (("topic", 1), ("lang", 0), ("source", 0.5)):
        weights = mixture_pdf.groupby(dimension).n_tokens.sum() ** exponent
        expected_tokens = (token_budget * weights / weights.sum()).tolist()
        for column, tolerance in (("probability", 1e-4), ("selected", 0.08)):
            actual_tokens = (
                (mixture_pdf.n_tokens * mixture_pdf[column])
                .groupby(mixture_pdf[dimension])
                .sum()
            )
            assert actual_tokens.tolist() == pytest.approx(
                expected_tokens, rel=tolerance
            )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["in memory", "by joins"])
def test_fully_samples_small_source_and_handles_edge_case_rows(
    spark, configure, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    rows = [
        (1, "big", 440),
        (1, "big", 440),
        (2, "big", None),
        (3, "small", 20),
        (4, "", 100),
        (None, None, -5),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [(i, "", source, None, None, n) for i, source, n in rows], DOCS_SCHEMA
        )
    )
    actual = tuples(
        sample_mixture(docs_df, {"source": {"big": 1, "small": 1, None: 1}}, 0.24),
        "doc_id",
        "probability",
        "selected",
        "tokens",
    )
    assert [row[1] for row in actual] == pytest.approx([0.25, 0.25, 0.25, 1, 0, 0.24])
    assert actual[0] == actual[1]
    assert [row[2:] for row in actual[3:5]] == [(True, "mine"), (False, "mine")]


def test_join_based_raking_matches_in_memory_raking_across_dimensions(spark, configure):
    rows = [
        (n, "", "abc"[n % 3], ("en", None)[n % 5 == 0], "xy"[n % 7 > 1], n * n)
        for n in range(60)
    ]
    targets = {
        "topic": Temperature(1),
        "lang": Temperature(3),
        "source": {"a": 3, "b": 2, "c": 1},
    }

    def compute_probabilities() -> list[float]:
        mixture_df = sample_mixture(
            spark.createDataFrame(rows, DOCS_SCHEMA),
            targets,
            keep_share=0.5,
            max_sweeps=2,
        )
        return [row[1] for row in tuples(mixture_df, "doc_id", "probability")]

    in_memory = compute_probabilities()
    configure({MAX_BROADCAST_BYTES_KEY: 0})
    assert compute_probabilities() == pytest.approx(in_memory)


def test_assigns_topics_and_token_counts(spark):
    texts = [
        None,
        "",
        "The Court: a LICENSE, at a price.",
        "server, price",
        "word " * 50_000 + "theorem",
    ]
    assert tuples(
        with_topic_and_size(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
        "topic",
        "n_tokens",
    ) == [
        (0, "general", 0),
        (1, "general", 0),
        (2, "law", 7),
        (3, "commerce", 2),
        (4, "science", 50_001),
    ]
