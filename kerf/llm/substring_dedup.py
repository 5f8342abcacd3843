"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A *window* is a substring of the minimum length. To co-locate equal windows in one suffix array,
texts are split into overlapping *chunks*: runs of windows with the same *anchor* (minimizer), the
minimum hash of their shorter substrings. Equal windows have equal anchors, so the anchor is the
shard key. Identical chunks are deduplicated first and sent to their shard once, with a count. A chunk
that then holds the only occurrence of its anchor needs no suffix sort and is not shuffled:
it is entirely repeated if it had duplicates, and otherwise contains no repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.paths import to_uri
from kerf.distributed.scratch import create_scratch_folder
from kerf.llm.arrays import (
    run_start_mask,
    expand_ranges,
    flatten_to_bytes,
    counts_to_offsets,
    splitmix64,
    split_batches,
)
from kerf.llm.frames import (
    Lookup,
    configure_arrow_batch_size,
    store,
    text_key,
    unwrap_row,
    utf8,
    wrap_row,
)
from kerf.llm.induced_sort import sorted_suffixes
from kerf.llm.spill import SpillManager, sort_by_position

# `piece` is the chunk hash. A periodic chunk contains its anchor more than once and may repeat its own windows.
CHUNK_SCHEMA = "key binary, copies int, start int, size int, anchor long, periodic boolean, piece binary"
SPANS_TYPE = "array<struct<start: int, stop: int>>"
BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))
HASH_BASE = 0x9E3779B97F4A7C15
WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and memory settings. They do not affect the result.

    Attributes:
        anchor_share: Anchor length as a fraction of the minimum match length.
        shard_bytes: Average number of text bytes per suffix array.
        max_anchor_pieces: Skew threshold. If an anchor has more distinct chunks, they are split
            again using longer anchors. Recursion ends at the latest when an anchor spans a whole window.
        block: Number of suffixes a task processes at a time.
        queue_bytes: Memory limit for each queue and array, above which it spills to files.
    """

    anchor_share: float = 0.5
    shard_bytes: int = 6 << 20
    max_anchor_pieces: int = 4096
    block: int = 1 << 17
    queue_bytes: int = 32 << 20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte of `text` covered by a repeated substring of at least `min_bytes` bytes.

    All occurrences are removed, both within and across documents, even if they overlap.
    Matches never cross document boundaries.

    Returns every row with two added columns, which replace any of the same name: `removed`, the
    sorted maximal removed byte ranges (start, stop), and `remainder`, the remaining bytes. The latter
    is binary because a range may end inside a character. Null text is treated as empty. Duplicate rows
    count as repeats of each other, and only the `text` column is compared.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    configure_arrow_batch_size(docs.sparkSession)
    keyed_docs = wrap_row(docs, key=text_key("text"))
    text_bytes = utf8("row.text")
    texts = keyed_docs.select("key", text_bytes.alias("data"), F.lit(1).alias("copies"))
    start_ranges = _find_repeated_starts(texts, min_bytes, sharding)
    docs_with_spans = Lookup.of(_merge_repeated_spans(start_ranges, min_bytes)).join_to(
        keyed_docs, "key", how="left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), text_bytes)
    return unwrap_row(
        docs_with_spans,
        removed=F.coalesce("spans", F.array().cast(SPANS_TYPE)),
        remainder=F.coalesce(
            F.arrow_udf(_remove_spans, "binary")(affected_text, "spans"), text_bytes
        ),
    )


def _find_repeated_starts(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the ranges (key, first, last) where repeated windows start in texts (key, data, copies)."""
    split_fn = partial(
        _split_into_chunks,
        length=length,
        anchor_length=max(1, round(length * sharding.anchor_share)),
    )
    chunks = store(texts.mapInArrow(split_fn, CHUNK_SCHEMA))
    anchor_flags = chunks.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | F.max("periodic")).alias("recurs")
    )
    chunks = store(
        Lookup.of(anchor_flags.filter("recurs").drop("recurs")).join_to(
            chunks, "anchor"
        )
    )
    unique_chunks = store(
        chunks.groupBy("anchor", "piece", "size", "periodic")
        .agg(
            F.least(F.sum("copies"), F.lit(2)).alias("copies"),
            F.min(F.struct("key", "start")).alias("at"),
        )
        .select(
            "anchor", "piece", "size", "periodic", F.col("copies").cast("int"), "at.*"
        )
    )
    chunk_counts = unique_chunks.groupBy("anchor").agg(F.count("*").alias("rivals"))
    unique_chunks = Lookup.of(chunk_counts.filter(F.col("rivals") > 1)).join_once(
        unique_chunks, "anchor", how="left"
    )
    is_singleton = F.col("rivals").isNull() & ~F.col("periodic")
    is_skewed = F.coalesce("rivals", F.lit(1)) > sharding.max_anchor_pieces
    ranges = _search_shards(
        texts, unique_chunks.filter(~is_singleton & ~is_skewed), length, sharding
    )
    ranges = ranges.union(
        unique_chunks.filter(is_singleton).select(
            "piece", F.lit(0), F.col("size") - length
        )
    )
    if not unique_chunks.filter(is_skewed).isEmpty():
        skewed_chunks = store(_fetch_chunks(texts, unique_chunks.filter(is_skewed)))
        longer_anchor_config = replace(
            sharding, anchor_share=(7 + sharding.anchor_share) / 8
        )
        skewed_chunks = skewed_chunks.select(
            F.col("piece").alias("key"), "data", "copies"
        )
        ranges = ranges.union(
            _find_repeated_starts(skewed_chunks, length, longer_anchor_config)
        )
    occurrences = Lookup.of(ranges).join_to(
        chunks.select("piece", "key", "start"), "piece"
    )
    return occurrences.select(
        "key",
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last"))
    )


def _search_shards(
    texts: DataFrame, chunks: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    spark = texts.sparkSession
    total_bytes = chunks.agg(F.sum("size")).first()[0] or 0
    min_shards = min(
        spark.sparkContext.defaultParallelism, 8 * total_bytes // sharding.shard_bytes
    )
    num_shards = max(1, min_shards, -(-total_bytes // sharding.shard_bytes))
    spill_uri = to_uri(spark, create_scratch_folder(spark, "queues"))
    search_fn = partial(
        _search_shard, length=length, sharding=sharding, spill_uri=spill_uri
    )
    partitioned_chunks = (
        _fetch_chunks(texts, chunks).repartition(num_shards, "anchor").drop("anchor")
    )
    return partitioned_chunks.mapInArrow(search_fn, "piece binary, first int, last int")


def _fetch_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Fetch the bytes of each chunk from one source text that contains it."""
    request = F.struct("anchor", "piece", "copies", "start", "size")
    requests = store(
        chunks.groupBy("key").agg(F.collect_list(request).alias("requests"))
    )
    sources = Lookup.of(requests.select("key")).join_to(
        texts.select("key", "data"), "key"
    )
    sources_with_requests = sources.dropDuplicates(["key"]).join(requests, "key")
    return sources_with_requests.mapInArrow(
        _extract_chunks, "anchor long, piece binary, copies int, data binary"
    )


def _merge_repeated_spans(start_ranges: DataFrame, length: int) -> DataFrame:
    """Merge each text's repeated windows into maximal byte ranges."""
    window_spec = Window.partitionBy("key").orderBy("first", "last")
    max_prev_stop = (
        F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + length
    )
    is_new_span = F.when(F.col("first") <= max_prev_stop, 0).otherwise(1)
    numbered = (
        start_ranges.distinct()
        .withColumn("opens", is_new_span)
        .withColumn("span", F.sum("opens").over(window_spec))
    )
    span = F.struct(
        F.min("first").alias("start"), (F.max("last") + length).alias("stop")
    )
    spans = numbered.groupBy("key", "span").agg(span.alias("range"))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("range")).alias("spans")
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining the hashes of shorter substrings."""
    hashes, hashed_length = BYTE_HASHES[data], 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        mixed = hashes[:-step] * np.uint64(HASH_BASE)
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[step:]
        hashed_length += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the windows where the anchor changes, their anchors, and the windows starting at their anchor."""
    run_starts, anchors, anchor_starts = [], [], []
    for start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[start : start + WINDOWS_PER_BATCH + length - 1], anchor_length
        )
        min_hashes = _sliding_minima(hashes, length - anchor_length + 1)
        run_starts.append(start + np.flatnonzero(run_start_mask(min_hashes)))
        anchors.append(min_hashes[run_starts[-1] - start])
        anchor_starts.append(
            start + np.flatnonzero(min_hashes == hashes[: len(min_hashes)])
        )
    is_new_run = run_start_mask(np.concatenate(anchors))
    return (
        np.concatenate(run_starts)[is_new_run],
        np.concatenate(anchors)[is_new_run],
        np.concatenate(anchor_starts),
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    max_windows = length - anchor_length + 1
    for batch in split_batches(batches, "data"):
        data, offsets = flatten_to_bytes(batch["data"])
        if len(data) < length:
            continue
        run_starts, anchors, anchor_starts = _find_anchors(data, length, anchor_length)
        boundaries = np.union1d(run_starts, offsets)
        row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        stops = np.minimum(boundaries[1:], offsets[row_ids + 1] - length + 1)
        # Periodic text produces long runs of one anchor, so split runs to cap the chunk size.
        chunk_counts = np.maximum(0, -((boundaries[:-1] - stops) // max_windows))
        starts = np.repeat(boundaries[:-1], chunk_counts) + max_windows * expand_ranges(
            0, chunk_counts
        )
        sizes = (
            np.minimum(np.repeat(stops, chunk_counts) - starts, max_windows)
            + length
            - 1
        )
        row_ids, view = np.repeat(row_ids, chunk_counts), memoryview(data)
        digests = [
            xxhash.xxh3_128_digest(view[i : i + n])
            for i, n in zip(starts.tolist(), sizes.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "copies": batch["copies"].take(row_ids),
                "start": (starts - offsets[row_ids]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors[
                    np.searchsorted(run_starts, starts, "right") - 1
                ].view(np.int64),
                "periodic": anchor_starts.searchsorted(starts + sizes - length)
                > anchor_starts.searchsorted(starts),
                "piece": pa.array(digests, pa.binary()),
            }
        )


def _extract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data"):
        data, offsets = flatten_to_bytes(batch["data"])
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        starts = offsets[batch["requests"].value_parent_indices()] + requests["start"]
        ranges = zip(starts.tolist(), requests["size"].to_pylist())
        chunk_data = pa.array(
            [data[start : start + size].tobytes() for start, size in ranges],
            pa.binary(),
        )
        yield requests.select(["anchor", "piece", "copies"]).append_column(
            "data", chunk_data
        )


def _search_shard(
    batches: Iterable[pa.RecordBatch],
    length: int,
    sharding: ShardingConfig,
    spill_uri: str,
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's chunks and yield the ranges where repeated windows start."""
    digests, sizes, copies = [], [], []

    def read_chunk_data() -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "data"):
            data, offsets = flatten_to_bytes(batch["data"])
            digests.append(pa.concat_arrays([batch["piece"]]))
            sizes.append(np.diff(offsets))
            copies.append(batch["copies"].to_numpy().astype(np.uint8))
            yield data

    def iter_window_counts() -> Iterator[np.ndarray]:
        for size, count in zip(sizes, copies):
            run_lengths = np.column_stack(
                (size - length + 1, np.full(len(size), length - 1))
            )
            yield np.repeat(
                np.column_stack((count, np.zeros_like(count))), run_lengths.ravel()
            )

    with SpillManager(spill_uri, sharding.block, sharding.queue_bytes) as spill:
        text = spill.array(read_chunk_data(), np.uint8)
        if not len(text):
            return
        repeated_starts = _find_repeated_windows(
            text, spill.array(iter_window_counts(), np.uint8), length, spill
        )
        chunk_hashes = pa.concat_arrays(digests)
        offsets = counts_to_offsets(np.concatenate(sizes))
        for (positions,) in sort_by_position(spill, repeated_starts, len(text), 1):
            chunk_ids = np.searchsorted(offsets, positions, "right") - 1
            run_starts = np.flatnonzero(
                run_start_mask(chunk_ids)
                | run_start_mask(positions - np.arange(len(positions)))
            )
            run_ends, chunk_ids = (
                np.append(run_starts[1:], len(positions)) - 1,
                chunk_ids[run_starts],
            )
            first, last = (
                (positions[bound] - offsets[chunk_ids]).astype(np.int32)
                for bound in (run_starts, run_ends)
            )
            yield pa.record_batch(
                {"piece": chunk_hashes.take(chunk_ids), "first": first, "last": last}
            )


def _find_repeated_windows(
    text: np.ndarray, counts: np.ndarray, length: int, spill: SpillManager
) -> Iterator[np.ndarray]:
    """Yield the start positions of windows that occur at least twice, weighting each start by `counts`."""
    last_position, last_group, groups_seen = 0, -1, 0
    for positions, lcp in sorted_suffixes(text, length, spill):
        groups = groups_seen + np.cumsum(lcp < length)
        groups_seen = groups[-1]
        weights = counts[positions]
        valid_idx = np.flatnonzero(weights)
        positions = np.append(last_position, positions[valid_idx])
        groups = np.append(last_group, groups[valid_idx])
        last_position = positions[-1]
        last_group = groups[-1]
        equals_next = groups[:-1] == groups[1:]
        is_repeated = np.append(
            False, equals_next | (weights[valid_idx] > 1)
        ) | np.append(equals_next, False)
        yield positions[is_repeated][None]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), len(data)]
        return b"".join(data[start:stop] for start, stop in zip(starts, stops))

    pairs = zip(texts, spans.to_pylist())
    remainders = [
        remove_from_text(data.as_py(), text_spans) if text_spans else None
        for data, text_spans in pairs
    ]
    return pa.array(remainders, pa.binary())
