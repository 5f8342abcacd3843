"""Test fuzzy lexicon matching against brute force and the toxicity model against held-out labels.

All insults in this module are synthetic test data.
"""

import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerf.llm import queries
from kerf.llm.lexicon import LexiconTrie, allowed_edits
from kerf.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    random_text,
    with_conflicting_columns,
    write_table,
)
from tests.llm.test_line_dedup import close
from tests.support import read_input, tuples


@settings(max_examples=200, deadline=None)
@given(
    terms=st.lists(
        st.from_regex("[abé]{1,12}-?", fullmatch=True), max_size=8, unique=True
    ),
    words=st.lists(st.text("abéz", max_size=13), max_size=20),
)
def test_trie_finds_exactly_the_terms_within_edit_distance(terms, words):
    words = [*words, "a" * 40, *(term[1:-1] + "b" for term in terms)]
    expected = set()
    for word_idx, word in enumerate(words):
        for term_idx, term in enumerate(terms):
            edit_counts = [
                edits
                for edits in range(allowed_edits(term) + 1)
                if close(word, term, edits)
            ]
            if term.endswith("-"):
                edit_counts = [0] * word.startswith(term[:-1])
            expected |= {(word_idx, term_idx, edits) for edits in edit_counts[:1]}
    assert sorted(
        map(tuple, LexiconTrie(terms).match(pa.array(words)).T.tolist())
    ) == sorted(expected)


def test_flags_misspelled_abuse_but_not_quotations():
    abusive_texts = [
        "What an IDIOT!",
        "you id1ot",
        "such a m*ron",
        "I said you are an imbecille",
        'A "nice" day for an idiot with "friends".',
        "He said\nidiot",
        'An open " mark, idiot',
        'The word "idiot" is rude. Stop using it so very often, idiot.',
    ]
    benign_texts = [
        'She shouted "you idiot" and left.',
        "Il a crié « idiot » hier.",
        "He was called a moron.",
        "An idea.",
    ]
    scores = (
        ToxicityModel.of_terms()
        .scores(pa.array(abusive_texts + benign_texts))
        .to_pylist()
    )
    assert [score >= 0.5 for score in scores] == [True] * len(abusive_texts) + [
        False
    ] * len(benign_texts)


def test_learns_toxic_terms_ignores_benign_near_matches_and_scores_edge_cases(spark):
    texts = [
        f"{random_text(i, 30)} {'grobnak' if i % 4 == 0 else 'grobnik' * (i % 3 == 0)}"
        for i in range(120)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(120)),
        (0, 0),
        (None, 1),
        (120, None),
        (121, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, "", None]))
    model = fit_toxicity(
        docs_df,
        with_conflicting_columns(
            spark.createDataFrame(labels, "doc_id long, toxic int")
        ),
    )
    unseen_texts = [
        "grobnak",
        "a gr0bnak",
        "grobnik",
        None,
        "",
        random_text(1, 100_000) + " grobnak",
        "grobnak",
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            documents(spark, unseen_texts, [1, 2, 3, 4, 5, None, 1])
        ),
        model,
    )
    actual = tuples(scored_df, "doc_id", "predicted", "score", "row")
    assert [row[1] for row in actual] == [1, 1, 1, 0, 0, 0, 1]
    assert actual[4][2:] == actual[5][2:] == (model.base, "mine")


def test_flags_mild_terms_only_in_close_proximity(spark):
    def make_mild_terms(start: int, count: int) -> list[str]:
        return [f"zwyx{random_text(1000 + (start + n) % 40, 1)}" for n in range(count)]

    counts = [4 if i % 4 == 0 else int(i % 9 == 1) for i in range(160)]
    texts = [
        " ".join([random_text(i, 30), *make_mild_terms(i, count)])
        for i, count in enumerate(counts)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(n > 1)) for i, n in enumerate(counts)], "doc_id long, toxic int"
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    scattered_text = f" {random_text(2000, 300)} ".join(make_mild_terms(0, 40))
    clustered_texts = [
        " ".join([random_text(2000, n), *make_mild_terms(0, 4), random_text(2001, 500)])
        for n in (0, 126, 254, 9000)
    ]
    scores = model.scores(
        pa.array([*make_mild_terms(0, 1), scattered_text, *clustered_texts])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [False, False, True, True, True, True]


def test_keeps_seed_terms_when_training_data_is_uninformative(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int"
    )
    model = fit_toxicity(documents(spark, ["", " ", "?"]), labels_df)
    assert [
        score >= 0.5 for score in model.scores(pa.array(["", "moron"])).to_pylist()
    ] == [False, True]


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input(input_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    corrupted_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in true_labels.items()
    ]
    rows = queries.toxicity_scores(
        spark,
        write_table(
            tmp_path, "labels", doc_id=list(true_labels), toxic=corrupted_labels
        ),
    ).collect()
    assert {
        row.doc_id for row in rows if row.held_out
    } & true_labels.keys() == held_out_ids
    flagged_ids = {row.doc_id for row in rows if row.predicted} & held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if true_labels[doc_id]}
    assert len(flagged_ids & toxic_ids) >= 0.9 * max(len(flagged_ids), len(toxic_ids))
