"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.arrays import expand_ranges, counts_to_offsets, split_batches
from kerf.llm.frames import configure_arrow_batch_size
from kerf.llm.tokens import Encoder

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_SHARD = 1 << 32
ROW_BYTES = 256
TOKENS_PER_BATCH = 1 << 20
# Encoding needs about 20 times the input text size in working memory.
ENCODED_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenise each `text`, append `end_id` and pack it into sequences of at most `window` tokens.

    Only documents longer than `window` are split, into full-window chunks followed by a remainder.
    Documents are hash-partitioned into shards of about `shard_bytes`, which also mixes their
    sources. Within a shard, chunks are assigned, longest first, to the best-fitting open sequence.

    Returns one row per chunk: doc_id, start (in the document), length, doc_tokens, sequence_id,
    offset (in the sequence) and ids (little-endian unsigned 32-bit). Sequence ids are unique but
    not consecutive. The result does not depend on input order or partitioning. A null or empty
    text produces only `end_id`. Rows with null or duplicate ids are packed too. Other columns are
    ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    shards = (
        texts.repartition(-(-total_bytes // shard_bytes), "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    pack = partial(
        _pack_shard,
        tokenizer=tokenizer,
        window=window,
        end_id=end_id,
        pool_bytes=2 * shard_bytes,
    )
    return shards.mapInArrow(pack, PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, token ids padded to `window`, and chunk lengths."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("parts.length").alias("lengths")
    )


class FreeSpaceIndex:
    """Index of open sequences by free space, backed by a segment tree for best-fit lookups.

    Leaf c stores c if some sequence has exactly that much free space, otherwise 0. Each internal
    node stores the maximum of its children.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window)]

    def add(self, sequence_id: int, free_space: int) -> None:
        """Index a sequence by its free space."""
        self._by_room[free_space].append(sequence_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit sequence for `length` and return (id, free space), or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        sequence_id = self._by_room[free_space].pop()
        self._update(free_space)
        return sequence_id, free_space

    def _update(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        tree[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a zero-based sequence id and an offset. Lengths must not exceed `window`."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = FreeSpaceIndex(window)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, free_space = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequence_id,
            window - free_space,
        )
        if free_space > length:
            open_sequences.add(sequence_id, free_space - length)
    return sequence_ids, offsets


def _pack_shard(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    window: int,
    end_id: int,
    pool_bytes: int,
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_SHARD
    for doc_ids, tokens, sizes in _iter_token_pools(
        batches, _get_cached_encoder(tokenizer.value), end_id, pool_bytes
    ):
        chunk_counts = -(-sizes // window)
        doc_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
        starts = window * expand_ranges(0, chunk_counts)
        lengths = np.minimum(sizes[doc_indices] - starts, window)
        pool_offsets = counts_to_offsets(sizes)[doc_indices] + starts
        sequence_ids, offsets = best_fit_decreasing(lengths, window)
        for indices in np.array_split(
            np.lexsort((offsets, sequence_ids)), -(-len(tokens) // TOKENS_PER_BATCH)
        ):
            ranges = zip(pool_offsets[indices].tolist(), lengths[indices].tolist())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices[indices]),
                    "start": starts[indices],
                    "length": lengths[indices],
                    "doc_tokens": sizes[doc_indices[indices]],
                    "sequence_id": next_sequence_id + sequence_ids[indices],
                    "offset": offsets[indices],
                    "ids": pa.array(
                        [tokens[start : start + n].tobytes() for start, n in ranges],
                        pa.binary(),
                    ),
                }
            )
        next_sequence_id += int(sequence_ids.max()) + 1


def _get_cached_encoder(broadcast_value: dict) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value so later tasks reuse its cache."""
    if "encoder" not in broadcast_value:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_value["encoder"] = Encoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a shard's doc ids, token ids and token counts, in several pools if duplicate rows skew it."""
    doc_metadata, token_buffer, input_bytes = [], bytearray(), 0

    def build_pool() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, sizes = zip(*doc_metadata)
        return (
            pa.concat_arrays(doc_ids),
            np.frombuffer(token_buffer, "<u4"),
            np.concatenate(sizes),
        )

    for batch in split_batches(batches, "text", ENCODED_BYTES):
        tokens, offsets = encoder.encode(batch["text"])
        token_buffer += np.insert(tokens, offsets[1:], end_id).astype("<u4").tobytes()
        doc_metadata.append((pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1))
        input_bytes += batch.nbytes + ROW_BYTES * len(batch)
        if input_bytes > pool_bytes:
            yield build_pool()
            doc_metadata, token_buffer, input_bytes = [], bytearray(), 0
    if doc_metadata:
        yield build_pool()
