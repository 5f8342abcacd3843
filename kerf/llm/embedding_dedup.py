"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with high cosine similarity have a small squared distance. If that distance budget is
split across blocks of coordinates in proportion to their width, a matching pair must be within
budget in at least one block. A range join in each low-dimensional block therefore finds every
match, and candidate pairs are verified against the full vectors. A random rotation is applied
first to balance the variance across blocks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.arrays import flatten_to_bytes, to_lists, to_matrix
from kerf.llm.frames import Lookup, assign_tiles, store
from kerf.llm.graph import connected_components, find_component_roots
from kerf.llm.vectors import is_valid_vector, vector_key

# Rotated unit vectors are quantized by scaling to this length and rounding. Squared distances are then
# integers that float32 represents exactly, so all tasks agree on which block owns a pair.
GRID = 2000
ROWS_PER_BATCH = 128
VALUES_PER_BATCH = 1 << 20
ROUTED_VECTORS_SCHEMA = "key binary, copies long, payload binary, visits array<struct<cell: long, is_probe: boolean>>"


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the similarity join. They do not affect the result.

    Attributes:
        block_width: Number of coordinates per block.
        cell_values: Mean number of vector components assigned to each home cell of a block.
        sample_values: Maximum number of vector components sampled to choose cell boundaries.
        seed: Seed for the random rotation.
    """

    block_width: int = 8
    cell_values: int = 1 << 19
    sample_values: int = 1 << 22
    seed: int = 0


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, layout: JoinLayout = JoinLayout()
) -> DataFrame:
    """Group near-duplicates, returning (vec_id, n_links, component_id, kept) per (vec_id, embedding) row.

    Rows are linked if their cosine similarity, in double precision, is at least `threshold`.
    `n_links` is a row's number of direct links, `component_id` is the smallest id in its connected
    component, and `kept` is true if that is the row's own id. Links are counted within each task;
    the full edge list is never materialized.

    Null vectors, zero vectors and vectors with a null or non-finite component have no links.
    Shorter vectors are zero-padded. Duplicate rows are linked like any other identical vectors.
    `component_id` is null only if the component has no non-null id. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    is_valid = is_valid_vector("embedding") & F.exists("embedding", lambda x: x != 0)
    key = F.when(is_valid, vector_key("embedding"))
    keyed_df = store(embeddings.select("vec_id", "embedding", key.alias("key")))
    distinct_df = store(
        keyed_df.filter(F.isnotnull("key"))
        .groupBy("key")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    tile_links = _find_links(distinct_df.drop("least_id"), threshold, layout)
    components = connected_components(tile_links.part("key", "root").named("a", "b"))

    duplicate_links_df = distinct_df.filter(F.col("copies") > 1).select(
        "key", F.col("copies") - 1
    )
    link_counts_df = tile_links.rows.select("key", "links").union(duplicate_links_df)
    link_counts_df = link_counts_df.groupBy("key").agg(F.sum("links").alias("n_links"))
    linked_df = components.join_to(
        link_counts_df.join(distinct_df.select("key", "least_id"), "key"),
        "key",
        how="left",
    )
    linked_df = store(linked_df.withColumn("component", F.coalesce("component", "key")))
    component_ids = Lookup.of(
        linked_df.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    results = Lookup.of(
        component_ids.join_to(linked_df, "component").select(
            "key", "n_links", "component_id"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return results.join_to(keyed_df.drop("embedding"), "key", how="left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_links(vectors: DataFrame, threshold: float, layout: JoinLayout) -> Lookup:
    """Return (key, links, root): each linked vector's link count and local component root per tile."""
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    is_float32 = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    partitioner = SubspacePartitioner(
        dimensions, np.float32 if is_float32 else np.float64, threshold, layout
    )
    rows_per_cell = max(1, layout.cell_values // dimensions)
    if num_vectors > rows_per_cell:
        sample_size = min(
            256 * num_vectors // rows_per_cell,
            max(2, layout.sample_values // dimensions),
        )
        sample = vectors.orderBy("key").limit(sample_size).select("embedding").toArrow()
        partitioner.place_walls(
            sample["embedding"],
            math.ceil(math.log2(min(num_vectors / rows_per_cell, sample_size))),
        )
    routed_df = store(vectors.mapInArrow(partitioner.route, ROUTED_VECTORS_SCHEMA))
    members_df = routed_df.select("key", "copies", "payload", F.inline("visits"))
    members_df = members_df.withColumn("at_home", F.col("is_probe"))
    tiles = assign_tiles(members_df, "cell", F.lit(1), 3 * rows_per_cell).groupBy(
        "cell", "tile"
    )
    return Lookup.of(
        tiles.applyInArrow(
            lambda tile: partitioner.join(tile), "key binary, links long, root binary"
        )
    )


class SubspacePartitioner:
    """Rotates vectors, splits them into blocks with a distance budget, and partitions each block with a k-d tree."""

    def __init__(
        self, dimensions: int, dtype: type, threshold: float, layout: JoinLayout
    ) -> None:
        self.threshold = threshold
        self.width = layout.block_width
        self.blocks = -(-dimensions // self.width)
        self.dimensions = self.blocks * self.width
        self.rotation = np.linalg.qr(
            np.random.default_rng(layout.seed).normal(size=(self.dimensions,) * 2)
        ).Q
        # Pack each vector and its quantized point into one binary value, which Spark copies without decoding.
        self.payload = np.dtype(
            [
                ("vector", dtype, (self.dimensions,)),
                ("point", np.int16, (self.blocks, self.width)),
            ]
        )
        # Allow for quantization error of at most one in each coordinate of a difference.
        max_distance = GRID * math.sqrt(2 - 2 * threshold) + math.sqrt(self.dimensions)
        self.budget = math.ceil(max_distance**2 / self.blocks) + 1
        self.depth, self.walls = 0, np.zeros((self.blocks, 1))

    def place_walls(self, sample: pa.ChunkedArray, depth: int) -> None:
        """Fit a k-d tree of the given depth to each block, cycling through axes and splitting at sample medians."""
        self.depth, self.walls = depth, np.zeros((self.blocks, 1 << depth))
        for split_values, points in zip(
            self.walls, self._encode(sample)["point"].swapaxes(0, 1)
        ):
            for level in range(depth):
                node = np.arange(len(points)) * (1 << level) // len(points)
                points = points[np.lexsort((points[:, level % self.width], node))]
                median_indices = (2 * np.arange(1 << level) + 1) * len(points) >> (
                    level + 1
                )
                split_values[1 << level : 2 << level] = points[
                    median_indices, level % self.width
                ]

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each vector's payload and list its home cells and the neighboring cells it is replicated to."""
        step = max(
            1, VALUES_PER_BATCH // max(self.dimensions, self.blocks << self.depth)
        )
        chunks = (
            source[start : start + step]
            for source in batches
            for start in range(0, len(source), step)
        )
        for batch in chunks:
            payloads = self._encode(batch["embedding"])
            assignments = [
                self._visits(block, payloads["point"][:, block])
                for block in range(self.blocks)
            ]
            rows, cells, is_home_cell = map(np.concatenate, zip(*assignments))
            order = np.argsort(rows, kind="stable")
            cell_structs = pa.StructArray.from_arrays(
                [cells[order], is_home_cell[order]], ["cell", "is_probe"]
            )
            serialized = pa.array(
                [payload.tobytes() for payload in payloads], pa.binary()
            )
            batch = batch.drop_columns("embedding").append_column("payload", serialized)
            yield batch.append_column(
                "visits", to_lists(cell_structs, np.bincount(rows))
            )

    def join(self, tile: pa.Table) -> pa.Table:
        """Find links between a tile's probes and members, skipping pairs covered by an earlier block."""
        block = tile["cell"][0].as_py() % self.blocks
        payloads = flatten_to_bytes(tile["payload"].combine_chunks())[0].view(
            self.payload
        )
        vectors = _scale_vectors(payloads["vector"])
        points = payloads["point"].astype(np.float32)
        norms = np.linalg.norm(vectors, axis=1)
        copies = tile["copies"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        is_home_cell = tile["at_home"].to_numpy()
        key_ranks = pc.rank(tile["key"], tiebreaker="dense").to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in self._in_range(
            points[:, block], np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        ):
            is_canonical = ~is_home_cell[b] | (key_ranks[a] < key_ranks[b])
            a, b = a[is_canonical], b[is_canonical]
            for prev_block in range(block):
                diffs = points[a, prev_block] - points[b, prev_block]
                out_of_range = np.einsum("ij,ij->i", diffs, diffs) > self.budget
                a, b = a[out_of_range], b[out_of_range]
            is_similar = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= self.threshold
            )
            if is_similar.any():
                a, b = a[is_similar], b[is_similar]
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                roots = find_component_roots(len(roots), roots[a], roots[b])[roots]
        linked = np.flatnonzero(link_counts)
        keys = tile["key"]
        return pa.table(
            {
                "key": keys.take(linked),
                "links": link_counts[linked],
                "root": keys.take(roots[linked]),
            }
        )

    def _encode(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        payloads = np.empty(len(embeddings), self.payload)
        payloads["vector"] = to_matrix(embeddings, self.dimensions, np.float64)
        vectors = _scale_vectors(payloads["vector"])
        rotated = (
            vectors
            @ self.rotation
            * (GRID / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        payloads["point"] = np.rint(rotated).reshape(-1, self.blocks, self.width)
        return payloads

    def _visits(
        self, block: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells within range, returning row indices, cell ids and a home-cell mask.

        Replication between any two cells goes in one direction only, so a pair is compared once per block.
        """
        rows = np.arange(len(points))
        home_nodes = np.ones(len(points), np.int64)
        nodes = home_nodes
        sq_offsets = np.zeros(points.shape)
        for level in range(self.depth):
            axis = level % self.width
            home_nodes = 2 * home_nodes + (
                points[:, axis] >= self.walls[block, home_nodes]
            )
            offsets = points[rows, axis] - self.walls[block, nodes]
            near_nodes = 2 * nodes + (offsets >= 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[:, axis] = np.maximum(far_sq_offsets[:, axis], offsets**2)
            far_in_range = far_sq_offsets.sum(axis=1) <= self.budget
            rows = np.append(rows, rows[far_in_range])
            nodes = np.append(near_nodes, near_nodes[far_in_range] ^ 1)
            sq_offsets = np.vstack((sq_offsets, far_sq_offsets[far_in_range]))
        home_nodes = home_nodes[rows]
        is_routed = (nodes == home_nodes) | (
            (nodes > home_nodes) == ((nodes + home_nodes) % 2 == 1)
        )
        return (
            rows[is_routed],
            nodes[is_routed] * self.blocks + block,
            (nodes == home_nodes)[is_routed],
        )

    def _in_range(
        self, points: np.ndarray, probes: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of pairs within the distance budget, using a sweep along the last coordinate."""
        probes, members = (
            side[np.argsort(points[side, -1])] for side in (probes, members)
        )
        sq_norms = np.einsum("ij,ij->i", points, points)
        ones = np.ones(len(points), np.float32)
        left = np.column_stack((-2 * points, sq_norms, ones))
        right = np.column_stack((points, ones, sq_norms))[members]
        sweep_coords = points[members, -1]
        radius = math.isqrt(self.budget) + 1
        step = max(1, VALUES_PER_BATCH // self.dimensions)
        for start in range(0, len(probes), ROWS_PER_BATCH):
            batch = probes[start : start + ROWS_PER_BATCH]
            low, high = sweep_coords.searchsorted(
                [points[batch[0], -1] - radius, points[batch[-1], -1] + radius]
            )
            hits = np.flatnonzero(right[low:high] @ left[batch].T <= self.budget)
            for offset in range(0, len(hits), step):
                member_indices, probe_indices = np.divmod(
                    hits[offset : offset + step], len(batch)
                )
                yield batch[probe_indices], members[low + member_indices]


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so that squaring cannot overflow."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
