"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about `target_bytes` each to bound memory usage."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of text in `column`."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column], target_bytes)
    )
    # Python workers are reused and would otherwise retain memory from every kind of task they have run.
    pa.default_memory_pool().release_unused()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace. Return the vocabulary and each token's vocabulary index and row index."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(token_lists.flatten())
    indices = words.indices.to_numpy()
    non_empty = indices != pc.index(words.dictionary, "").as_py()
    return (
        words.dictionary,
        indices[non_empty],
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert an array of numeric lists to a matrix, right-padding short rows with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split values into lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is always True."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_starts(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each element."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
