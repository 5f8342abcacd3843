"""Tests for tokenization and sequence packing against the reference tokenizer and a naive best fit."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerf.llm import queries
from kerf.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from kerf.llm.tokens import Encoder
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import read_input, tuples

BLANKS = [" ", "  ", "\n", "\t", "\xa0", "\u2003", "\x1c", "\x00"]
FRAGMENTS = [
    *BLANKS,
    "a",
    "word",
    "'s",
    "'",
    ".",
    ",",
    "12",
    "é",
    "—",
    "日本",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("kerf.llm.tokens.MAX_CACHED_WORDS", 200)
    for text in (random_text(seed, 300) for seed in (1, 2, 1, 3, 2)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(queries.get_tokenizer_file())
        .with_name("word_bpe_49k.json")
        .read_text("utf-8")
    )
    token_ids, _ = Encoder(tokenizer_json).encode(pa.array(["Two  Words", None]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


@given(st.lists(st.integers(1, 12), max_size=40))
def test_segment_tree_packing_matches_naive_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [] if max(free_space, default=0) >= length else [12]
        free_space[
            free_space.index(
                min(capacity for capacity in free_space if capacity >= length)
            )
        ] -= length
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), 12)
    assert sorted(12 - np.bincount(sequence_ids, lengths)) == sorted(free_space)


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, tokenizer):
    docs = read_input(data_dir / "sf0.001", "documents")
    token_ids = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in docs
    }
    chunks = queries.packed_pieces(spark, str(data_dir / "sf0.001")).collect()
    assert sorted(chunk[:2] for chunk in chunks) == [
        (doc_id, start)
        for doc_id in sorted(token_ids)
        for start in range(0, len(token_ids[doc_id]), 1024)
    ]
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + 1024], "<u4"
        )
        assert chunk[2:5] == (
            len(chunk_tokens),
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.97 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 20_000)),
        (None, "no id"),
    ]
    doc_ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    packed_df, packed_repartitioned_df = (
        pack_documents(
            input_df, queries.get_tokenizer_file(), window=64, shard_bytes=60_000
        )
        for input_df in (docs_df, docs_df.repartition(3))
    )
    assert tuples(packed_df) == tuples(packed_repartitioned_df)
    sequences = dict(tuples(assemble_sequences(packed_df, 64), "sequence_id", "ids"))
    assert {len(sequence) for sequence in sequences.values()} == {4 * 64}
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in tuples(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(
            sequences[sequence_id], "<u4", length, 4 * offset
        ).tolist()
    for doc_id, text in rows:
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "").ids,
            0,
        ] * doc_ids.count(doc_id)
