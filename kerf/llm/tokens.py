"""Batch encoding of texts into token ids using a `tokenizers` definition."""

import json
from itertools import chain, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerf.llm.arrays import flatten_to_bytes, counts_to_offsets

SPACE, COMMA, STOP = b" ,."
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
STARTS_WORD = np.array(
    [byte > SPACE and byte not in UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
WORDS_PER_CALL = 512
MAX_CACHED_WORDS = 600_000


class Encoder:
    """Batch encoder that produces the same ids as the tokenizer, without adding special tokens.

    A byte-level BPE tokenizer always starts a new token at a space before a word and at
    punctuation after one. Texts are therefore split at these boundaries and each distinct word is
    encoded once and cached, which is several times faster. Other tokenizers encode the unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        self._entries: dict[bytes, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        if not self._by_word:
            return self._tokenize(pc.fill_null(texts, "").to_pylist())
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data)] = is_boundary[_find_word_ends(data)] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        words = pc.dictionary_encode(segments)
        cache_indices = self._look_up(words.dictionary)
        ids = (
            pa.LargeListArray.from_arrays(self._offsets, self._ids)
            .take(cache_indices)
            .take(words.indices)
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _forget_newest(self) -> None:
        """Evict the newest cache entries, since the words seen first tend to be the most frequent."""
        self._entries = dict(islice(self._entries.items(), 2 * MAX_CACHED_WORDS // 3))
        self._offsets = self._offsets[: len(self._entries) + 1]
        self._ids = self._ids[: self._offsets[-1]]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words. Misses are concatenated, encoded, split and cached."""
        if len(self._entries) > MAX_CACHED_WORDS:
            self._forget_newest()
        cache_keys = words.to_numpy(zero_copy_only=False)
        cache_size = len(self._entries)
        cache_indices = np.fromiter(
            map(self._entries.get, cache_keys, repeat(-1)), np.int64
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = cache_size + np.arange(len(misses))

        data, offsets = flatten_to_bytes(words.take(misses))
        is_boundary = ~np.isin(offsets, _find_word_starts(data)) | (
            np.diff(offsets, append=0) < 2
        )
        is_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._tokenize(
            [
                data[start:stop].tobytes().decode()
                for start, stop in pairwise(offsets[is_boundary])
            ]
        )
        ends = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._entries.update(zip(cache_keys[misses], count(cache_size)))
        self._offsets, self._ids = np.append(
            self._offsets, len(self._ids) + ends
        ), np.append(self._ids, ids)
        return cache_indices

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == SPACE)
    return spaces[STARTS_WORD[data[spaces + 1]]]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    before_punctuation = np.flatnonzero((data[1:] == COMMA) | (data[1:] == STOP))
    return before_punctuation[IS_LETTER[data[before_punctuation]]] + 1


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and {SPACE, COMMA, STOP}.isdisjoint(token["content"].encode())
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
