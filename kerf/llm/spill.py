"""A priority queue and arrays that spill from task memory to disk."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from kerf.sources.named_files import resolve_filesystem


class SpillManager:
    """Manages a task's spill files in a dedicated folder that is deleted when the `with` block exits.

    Attributes:
        block: Number of records processed at a time.
        memory: Maximum bytes a queue or array may buffer before spilling.
    """

    def __init__(
        self, parent_uri: str, block: int = 1 << 17, memory: int = 32 << 20
    ) -> None:
        self.block, self.memory = block, memory
        self._files, parent = resolve_filesystem(parent_uri)
        if isinstance(self._files, fs.LocalFileSystem):
            self._files = fs.LocalFileSystem(use_mmap=True)
        self._folder = f"{parent}/{uuid.uuid4().hex}"

    def __enter__(self) -> SpillManager:
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete_dir(self._folder)

    def write(self, arrays: Iterable[np.ndarray]) -> str:
        """Write arrays sequentially to a new spill file and return its path."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(path, compression=None) as stream:
            for array in arrays:
                stream.write(array.tobytes())
        return path

    def read(
        self, path: str, dtype: type, offset: int = 0, size: int | None = None
    ) -> np.ndarray:
        """Read a file or byte range as an array. Files on a mounted file system are memory-mapped."""
        with self._files.open_input_file(path) as file:
            file.seek(offset)
            return np.frombuffer(file.read_buffer(size), dtype)

    def discard(self, path: str) -> None:
        """Delete a spill file created by `write`."""
        self._files.delete_file(path)

    def array(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate blocks into one array for read-only use, spilling if it exceeds the memory limit."""
        typed_blocks = (block.astype(dtype, copy=False) for block in blocks)
        buffered_blocks = [np.empty(0, dtype)]
        buffered_bytes = 0
        for block in typed_blocks:
            buffered_blocks.append(block)
            buffered_bytes += block.nbytes
            if buffered_bytes > self.memory:
                return self.read(
                    self.write(chain(buffered_blocks, typed_blocks)), dtype
                )
        return np.concatenate(buffered_blocks)


class Extent(NamedTuple):
    """The byte range of a run of records in a spill file."""

    path: str
    start: int
    size: int


class BucketQueue:
    """A disk-backed priority queue for scans that visit keys in ascending order.

    Records are the columns of an integer matrix whose first row is the key. `bounds` range-partition
    the keys into buckets, each of which is a FIFO queue. Whenever the buffered records exceed the
    spill manager's memory limit, they are all spilled to one file in bucket order, so that both
    writes and reads are sequential.
    """

    def __init__(
        self,
        spill_manager: SpillManager,
        bounds: np.ndarray,
        n_fields: int,
        dtype: type,
    ) -> None:
        self._area = spill_manager
        self._bounds = bounds
        self._fields = n_fields
        self._dtype = dtype
        self._bands: dict[int, deque[np.ndarray | Extent]] = defaultdict(deque)
        self._unread: Counter[str] = Counter()
        self._in_memory = 0

    def push(self, records: np.ndarray, in_front: bool = False) -> None:
        """Append records, which must be sorted by key, to their buckets. Prepend them if `in_front` is set."""
        records = records.astype(self._dtype, copy=False)
        offsets = np.searchsorted(records[0], self._bounds.astype(self._dtype))
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            run = records[:, offsets[bucket] : offsets[bucket + 1]].copy()
            (
                self._bands[bucket].appendleft
                if in_front
                else self._bands[bucket].append
            )(run)
        self._in_memory += records.nbytes
        if self._in_memory > self._area.memory:
            self._overflow()

    def pop(self, bucket: int, limit: float = np.inf) -> np.ndarray:
        """Dequeue and return a bucket's records, in whole runs, until it is empty or `limit` is reached."""
        runs = self._bands.get(bucket)
        loaded_runs = [np.empty((self._fields, 0), self._dtype)]
        n_records = 0
        while runs and n_records < limit:
            loaded_runs.append(self._load(runs.popleft()))
            n_records += loaded_runs[-1].shape[1]
        return np.concatenate(loaded_runs, axis=1)

    def _load(self, run: np.ndarray | Extent) -> np.ndarray:
        if not isinstance(run, Extent):
            self._in_memory -= run.nbytes
            return run
        records = self._area.read(run.path, self._dtype, run.start, run.size).copy()
        self._unread[run.path] -= 1
        if not self._unread[run.path]:
            self._area.discard(run.path)
        return records.reshape(self._fields, -1)

    def _overflow(self) -> None:
        buffered_runs = [
            (runs, index, run)
            for _, runs in sorted(self._bands.items())
            for index, run in enumerate(runs)
            if not isinstance(run, Extent)
        ]
        path = self._area.write(run for _, _, run in buffered_runs)
        offset = 0
        for runs, index, run in buffered_runs:
            runs[index] = Extent(path, offset, run.nbytes)
            offset += run.nbytes
        self._unread[path], self._in_memory = len(buffered_runs), 0


def sort_by_position(
    spill_manager: SpillManager, blocks: Iterable[np.ndarray], size: int, n_fields: int
) -> Iterator[np.ndarray]:
    """Sort records with an external bucket sort. Keys must be positions below `size` with few duplicates."""
    bounds = np.append(np.arange(0, size, 4 * spill_manager.block), size)
    queue = BucketQueue(spill_manager, bounds, n_fields, get_index_dtype(size))
    for records in blocks:
        queue.push(records.take(stable_argsort(records[0]), axis=1))
    for bucket in range(len(bounds) - 1):
        if (records := queue.pop(bucket)).size:
            yield records.take(stable_argsort(records[0]), axis=1)


def get_index_dtype(size: int) -> type:
    """Return int32 if it can index `size` elements with some headroom, otherwise int64."""
    return np.int32 if size < 1 << 30 else np.int64


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting keys with indices packed into the low bits is several times faster."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
