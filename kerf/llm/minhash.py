"""Near-duplicate document detection using one-permutation MinHash with optimal densification.

Signatures are split into LSH bands, and documents that match in a band share a bucket. Instead of
generating all pairs in a bucket, each member gets one edge to the bucket's hub, forming a star.
Candidate edges are verified against the full shingle sets. If a star's members end up in different
components, those outside its largest component are also compared with the rest, so no match is
lost to a dissimilar hub.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.arrays import (
    run_start_mask,
    splitmix64,
    split_batches,
    split_words,
    to_lists,
)
from kerf.llm.frames import (
    Lookup,
    assign_tiles,
    configure_arrow_batch_size,
    store,
    text_key,
    unwrap_row,
    wrap_row,
)
from kerf.llm.graph import connected_components, find_component_roots

SKETCH_SCHEMA = "doc_id long, key binary, n_shingles long, buckets array<long>"
MATRIX_CELLS = 1 << 22
# When sizing tiles, this many shingles count as one additional document.
SHINGLES_PER_DOCUMENT = 2000
# A star is skewed if the members outside its largest component fill more than this many tiles.
SKEW_THRESHOLD_TILES = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by
    its set of distinct shingles. A document shorter than one shingle uses its whole word sequence.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for a match, in percent.
        band_rows: Number of signature values per band.
        miss: Probability that two sets at the threshold share no bucket. Determines the band count.
        tile_documents: Number of typical-length documents on each side of a task's comparison.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-6
    tile_documents: int = 512

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate at or below `miss`."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-band_match_prob))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        vocabulary, word_indices, row_indices = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[word_indices]
        ngram_hashes = [word_hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                splitmix64(ngram_hashes[-1][:-1]) + word_hashes[offset:]
            )
        sets = []
        for start, stop in pairwise(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
        ):
            offset = max(0, min(stop - start, self.shingle_words) - 1)
            hashes = np.sort(ngram_hashes[offset][start : stop - offset])
            sets.append(hashes[run_start_mask(hashes)])
        return sets

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with its distinct shingle count and one LSH bucket per band."""
        hasher = OnePermutationHasher(self.bands * self.band_rows)
        for batch in split_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(hashes) for hashes in sets], np.int64)
            signatures = np.array(
                [hasher.signature(hashes) for hashes in sets if len(hashes)], np.uint64
            )
            salted_hashes = splitmix64(
                signatures.reshape(-1, hasher.bins)
                + np.arange(hasher.bins, dtype=np.uint64)
            )
            buckets = (
                salted_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            )
            with_counts = batch.drop_columns(["text"]).append_column(
                "n_shingles", pa.array(sizes)
            )
            yield with_counts.append_column(
                "buckets", to_lists(buckets, self.bands * (sizes > 0))
            )

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with a `shingles` column of shingle hashes."""
        for batch in split_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            shingle_lists = to_lists(
                np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
            )
            yield batch.drop_columns(["text"]).append_column("shingles", shingle_lists)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's probe-member pairs by exact Jaccard similarity; return spanning forest edges."""
        batches = split_batches(tile.to_batches(), "text")
        sets = [
            hashes for batch in batches for hashes in self.shingle_sets(batch["text"])
        ]
        is_probe = tile["is_probe"].to_numpy()
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(~is_probe)
        sizes = np.array([len(hashes) for hashes in sets])
        intersection_sizes = _intersection_sizes(sets, is_probe)
        union_sizes = sizes[probes, None] + sizes[members] - intersection_sizes
        left, right = np.nonzero(100 * intersection_sizes >= self.percent * union_sizes)
        components = pc.dictionary_encode(tile["component"].combine_chunks())
        codes = components.indices.to_numpy()
        roots = find_component_roots(
            len(components.dictionary), codes[probes[left]], codes[members[right]]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": components.dictionary.take(non_roots),
                "b": components.dictionary.take(roots[non_roots]),
            }
        )


class OnePermutationHasher:
    """Computes MinHash signatures with a single hash function (Li, Owen and Zhang, 2012; Shrivastava, 2017).

    The hash range is divided into bins, and each keeps its minimum hash. An empty bin copies the
    first non-empty bin in its own random probe order, which is the same for all sets.
    """

    def __init__(self, bins: int) -> None:
        self.bins = bins
        self._lower_edges = np.arange(bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // bins
        )
        random_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64))
        self._donors = np.argsort(random_keys.reshape(bins, bins))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of hashes, which must be sorted and non-empty."""
        min_indices = np.searchsorted(hashes, self._lower_edges)
        is_filled = np.diff(min_indices, append=len(hashes)) > 0
        donors = self._donors[~is_filled]
        min_indices[~is_filled] = min_indices[
            donors[np.arange(len(donors)), is_filled[donors].argmax(axis=1)]
        ]
        return hashes[min_indices]


def group_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster (doc_id, text) rows and return doc_id, n_shingles, component_id and kept for each.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Texts that are null or have no words match nothing. Duplicate rows are all
    returned, with the same result. `component_id` is null only if the component has no non-null id.
    Different texts with the same id are treated as different documents. Other columns are ignored.
    """
    sketches, members = _cluster_documents(docs, settings)
    component_id = F.coalesce("component_id", "doc_id")
    return members.join_to(sketches.drop("buckets"), "key", how="left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id in each cluster.

    All columns are preserved. Rows without words belong to no cluster and are always kept.
    """
    _, members = _cluster_documents(docs, settings)
    rows = members.join_to(wrap_row(docs, key=text_key("text")), "key", how="left")
    has_min_id = F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    deduplicated = rows.filter(F.isnull("tied") | (has_min_id & ~F.col("tied")))
    if not members.rows.filter("tied").isEmpty():
        tied_rows = rows.filter(has_min_id & F.col("tied"))
        resolved_ties = tied_rows.groupBy("component").agg(
            F.min_by("row", "key").alias("row")
        )
        return unwrap_row(deduplicated).union(unwrap_row(resolved_ties))
    return unwrap_row(deduplicated)


def _cluster_documents(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, Lookup]:
    """Return all sketches, and (key, component, component_id, tied) for texts in multi-row clusters."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key("text").alias("key"), "text"
    )
    sketches = store(texts.mapInArrow(settings.sketch, SKETCH_SCHEMA))
    non_empty_sketches = sketches.filter(F.col("n_shingles") > 0)
    components = _find_text_components(texts, non_empty_sketches, settings)

    # Count rows per id to detect ties for the cluster's smallest id.
    assignments = _with_component(
        non_empty_sketches.select("key", "doc_id"), components
    )
    id_counts = assignments.groupBy("component", "doc_id").count()
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "count"))
    clusters = id_counts.groupBy("component").agg(
        canonical["doc_id"].alias("component_id"),
        (canonical["count"] > 1).alias("tied"),
        F.sum("count").alias("n"),
    )
    clusters = Lookup.of(clusters.filter(F.col("n") > 1).drop("n"))
    return sketches, Lookup.of(
        clusters.join_to(assignments.drop("doc_id"), "component").distinct()
    )


def _find_text_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHashConfig
) -> Lookup:
    """Find the connected components of distinct texts that have at least one near duplicate."""
    stars = _build_star_edges(sketches)
    candidate_texts = stars.part("key").join_to(
        texts.drop("doc_id"), "key", how="left_semi"
    )
    texts = store(candidate_texts.dropDuplicates(["key"]))

    def verify_candidates(candidates: DataFrame) -> Lookup:
        weight = 1 + F.col("n_shingles") / SHINGLES_PER_DOCUMENT
        tiles = assign_tiles(candidates, "hub", weight, settings.tile_documents).join(
            texts, "key"
        )
        grouped = tiles.groupBy("hub", "tile")
        return Lookup.of(
            grouped.applyInArrow(
                lambda tile: settings.confirm(tile), "a binary, b binary"
            )
        )

    is_hub = F.xxhash64("key") == F.col("hub")
    hub_edges = verify_candidates(
        stars.rows.withColumns({"component": F.col("key"), "is_probe": is_hub})
    )
    components = connected_components(hub_edges)

    leaves = _with_component(stars.rows.filter(~is_hub), components)
    star_stats = (
        leaves.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    if not (split_stars := Lookup.of(star_stats.filter(F.col("outsiders") > 0))):
        return components
    leaves = split_stars.join_once(leaves, "hub").withColumn(
        "is_probe", F.col("component") != F.col("largest")
    )
    is_skewed = F.col("outsiders") > SKEW_THRESHOLD_TILES * settings.tile_documents
    if not split_stars.rows.filter(is_skewed).isEmpty():
        leaves = leaves.filter(~is_skewed).union(
            _prune_candidates(leaves.filter(is_skewed), texts, settings)
        )
    leaf_edges = verify_candidates(leaves.drop("largest", "outsiders"))
    return (
        connected_components(Lookup.of(leaf_edges.rows.union(components.rows)))
        if leaf_edges
        else components
    )


def _build_star_edges(sketches: DataFrame) -> Lookup:
    """Build distinct (hub, key, n_shingles) edges from each text to the hubs of its shared buckets."""
    entries = sketches.select("key", "n_shingles", F.explode("buckets").alias("bucket"))
    # Identify a hub by the hash of its key, which Spark aggregates much faster than the key itself.
    key_hash = F.xxhash64("key")
    hash_ranges = entries.groupBy("bucket").agg(
        F.min(key_hash).alias("hub"), F.max(key_hash).alias("other")
    )
    hubs = Lookup.of(hash_ranges.filter(F.col("hub") != F.col("other")).drop("other"))
    return Lookup.of(hubs.join_to(entries, "bucket").drop("bucket").distinct())


def _prune_candidates(
    leaves: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Drop leaves of skewed stars whose Jaccard upper bound is below the threshold.

    The bound comes from shingles unique to one document, which add to its unions but never to its
    intersections. Counting them takes linear time and avoids pairwise comparisons among documents
    that only share boilerplate.
    """
    candidate_texts = texts.join(leaves.select("key").distinct(), "key")
    shingles = candidate_texts.mapInArrow(
        settings.list_shingles, "key binary, shingles array<long>"
    )
    doc_freqs = (
        shingles.select("key", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), F.count("*").alias("n"))
    )
    unique_counts = Lookup.of(
        doc_freqs.filter(F.col("n") == 1).groupBy("key").agg(F.count("*").alias("own"))
    )
    with_counts = store(
        unique_counts.join_to(leaves, "key", how="left").fillna({"own": 0})
    )
    min_unique = Lookup.of(with_counts.groupBy("hub").agg(F.min("own").alias("fewest")))
    max_intersection = F.col("n_shingles") - F.col("own")
    min_union = F.col("n_shingles") + F.col("fewest")
    candidates = min_unique.join_to(with_counts, "hub").filter(
        100 * max_intersection >= settings.percent * min_union
    )
    return candidates.select(leaves.columns)


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    joined = components.join_once(df, "key", how="left")
    return joined.withColumn("component", F.coalesce("component", "key"))


def _intersection_sizes(sets: list[np.ndarray], is_probe: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every (probe, non-probe) pair using matrix multiplication."""
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_ids = set_ids[order]
    shingle_ids = np.cumsum(run_start_mask(hashes[order])) - 1
    probe_counts = np.bincount(shingle_ids, is_probe[set_ids])
    on_both_sides = ((probe_counts > 0) & (probe_counts < np.bincount(shingle_ids)))[
        shingle_ids
    ]
    set_ids = set_ids[on_both_sides]
    columns = np.cumsum(run_start_mask(shingle_ids[on_both_sides])) - 1

    sizes = np.zeros((is_probe.sum(), len(sets) - is_probe.sum()), np.int64)
    block_width = max(1, MATRIX_CELLS // len(sets))
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(columns // block_width)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] % block_width + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] % block_width] = 1
        sizes += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)
    return sizes
