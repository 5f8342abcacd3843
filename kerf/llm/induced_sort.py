"""External-memory construction of suffix and longest common prefix (LCP) arrays by induced sorting.

This is a blockwise version of Bingmann, Fischer and Osipov (2013). A suffix is *L-type* if it sorts
after the next suffix and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix
that follows an L-type one. Given the sorted LMS suffixes, an ascending scan pushes each L-type
suffix onto a priority queue when it visits that suffix's successor in the text, and a descending
scan does the same for S-type suffixes. To sort the LMS suffixes, an initial pair of scans names the
LMS substrings, and the reduced string of names, at most half as long, is sorted recursively.

All suffix tuples are stored in disk-backed queues, and the result is streamed. Only the symbols and
the LMS positions need random access, and their arrays are memory-mapped when large.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from kerf.llm.arrays import run_start_mask, run_starts
from kerf.llm.spill import (
    BucketQueue,
    SpillManager,
    get_index_dtype,
    sort_by_position,
    stable_argsort,
)

# The fields of a suffix tuple. ORIGIN is the rank or batch of the inducing suffix. HEAD and TAIL
# are the minimum LCP values that the scan saw just before and after the inducing suffix.
KEY, POSITION, ORIGIN, HEAD, TAIL = range(5)

# How a suffix entered the scan: from the queue, induced within the current batch, or as a sorted
# seed. Suffixes with equal keys are visited in this order.
QUEUED, INNER, SEED = range(3)

BYTE_BANDS = np.arange(257)

Blocks = Iterator[tuple[np.ndarray, np.ndarray]]


def sorted_suffixes(
    text: np.ndarray,
    cap: int,
    spill: SpillManager,
    bucket_bounds: np.ndarray = BYTE_BANDS,
) -> Blocks:
    """Yield all suffixes in descending order, as blocks of positions and LCP lengths.

    Each LCP is relative to the previously yielded suffix and is capped at `cap`. `bucket_bounds`
    partitions the alphabet so that each bucket has one symbol or a block's worth of occurrences.
    """
    if not len(text):
        return
    lms_positions, names, name_bounds = _name_lms_substrings(text, spill, bucket_bounds)
    reduced_suffixes = sorted_suffixes(names, -(-cap // 2), spill, name_bounds)
    ascending, descending = (
        _LcpScan(text, spill, bucket_bounds, sign, cap) for sign in (1, -1)
    )
    ascending.plant(
        _expand_reduced_suffixes(reduced_suffixes, text, lms_positions, cap)
    )
    descending.plant(ascending.run(with_seeds=False))
    yield from descending.run(with_seeds=True)


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, cap: np.ndarray | int
) -> np.ndarray:
    """Compute the LCP length of each suffix pair by direct comparison, up to `cap`."""
    max_lcp = np.minimum(cap, len(text) - np.maximum(left, right))
    lcp = np.zeros(len(left), np.int64)
    active_pairs, n_compared = np.flatnonzero(max_lcp > 0), 0
    while len(active_pairs):
        width = max(1, min(n_compared + 8, (1 << 14) // len(active_pairs)))
        offsets = np.arange(n_compared, n_compared + width)[:, None]
        left_symbols, right_symbols = (
            text.take(side[active_pairs] + offsets, mode="clip")
            for side in (left, right)
        )
        n_compared += width
        n_matched = np.where(left_symbols == right_symbols, n_compared, offsets).min(
            axis=0
        )
        lcp[active_pairs] = n_matched
        active_pairs = active_pairs[
            (n_matched == n_compared) & (n_compared < max_lcp[active_pairs])
        ]
    return np.minimum(lcp, max_lcp)


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, cap: int
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, returning `cap` for empty ranges."""
    lengths = stops - starts
    levels = np.frexp(np.maximum(lengths, 1))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.min_scalar_type(cap))
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    left_min, right_min = (
        table.take(row_offsets + start, mode="clip")
        for start in (starts, stops - (1 << levels))
    )
    return np.where(lengths > 0, np.minimum(left_min, right_min), cap)


class _InductionScan:
    """A single induced-sorting pass. A `sign` of -1 negates the keys to scan in descending order."""

    fields: int

    def __init__(
        self,
        text: np.ndarray,
        spill: SpillManager,
        bucket_bounds: np.ndarray,
        sign: int,
    ) -> None:
        self.text = text
        self.block = spill.block
        self.sign = sign
        self.dtype = get_index_dtype(len(text))
        self.bounds = bucket_bounds if sign > 0 else 1 - bucket_bounds[::-1]
        self.queue, self.seeds = (
            BucketQueue(spill, self.bounds, self.fields, self.dtype) for _ in range(2)
        )
        if sign > 0:
            # The empty suffix sorts first, and induces the suffix at the last position.
            self.queue.push(self.tuples(np.array([len(text) - 1])))

    def tuples(
        self, positions: np.ndarray, keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Build suffix tuples for the given positions."""
        rows = np.zeros((self.fields, len(positions)), self.dtype)
        rows[KEY], rows[POSITION] = (
            self.keys_at(positions) if keys is None else keys
        ), positions
        return rows

    def keys_at(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(positions).astype(self.dtype) * self.sign

    def inducers(
        self, rows: np.ndarray, kinds: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that induce their predecessor in the text, and the induced keys."""
        keys = self.keys_at(rows[POSITION] - 1)
        inducer_idx = np.flatnonzero(
            (keys >= rows[KEY] + (kinds == SEED)) & (rows[POSITION] > 0)
        )
        return inducer_idx, keys[inducer_idx]

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield tuples and their kinds in scan order, with the minimum induced key that must be queued.

        The caller must push a batch's induced suffixes before requesting the next batch.
        """
        for bucket, (low, high) in enumerate(
            zip(self.bounds.tolist(), self.bounds[1:].tolist())
        ):
            if high - low == 1:
                for kind, source in ((QUEUED, self.queue), (SEED, self.seeds)):
                    while (rows := source.pop(bucket, self.block)).size:
                        yield rows, np.full(rows.shape[1], kind, np.int8), low
            else:
                queued = self.queue.pop(bucket)
                seeds = self.seeds.pop(bucket)
                if queued.size or seeds.size:
                    yield *self._whole_band(queued, seeds, high), high

    def may_tie(self, origins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Return whether each tuple ties with the previous one, assuming equal key and kind."""
        raise NotImplementedError

    def _whole_band(
        self, queued: np.ndarray, seeds: np.ndarray, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-key bucket in memory, including all suffixes induced within the bucket."""
        generations = [np.concatenate((queued, seeds), axis=1)]
        kinds = [np.repeat(np.int8([QUEUED, SEED]), [queued.shape[1], seeds.shape[1]])]
        parents, offset = [np.arange(len(kinds[0]))], 0
        while len(kinds[-1]):
            inducer_idx, keys = self.inducers(generations[-1], kinds[-1])
            inducer_idx = inducer_idx[keys < high]
            keys = keys[keys < high]
            parents.append(offset + inducer_idx)
            offset += len(kinds[-1])
            generations.append(
                self.tuples(generations[-1][POSITION, inducer_idx] - 1, keys)
            )
            kinds.append(np.full(len(inducer_idx), INNER, np.int8))
        rows = np.hstack(generations)
        kind = np.hstack(kinds)
        ancestor = np.hstack(parents)

        sort_keys = rows[KEY].astype(np.int64) * 3 + kind
        order = stable_argsort(sort_keys)
        rank = np.empty_like(order)
        rank[order] = run_starts(
            run_start_mask(sort_keys[order])
            | ~self.may_tie(rows[ORIGIN, order], kind[order])
        )
        # Prefix doubling: break ties between INNER suffixes by ancestor rank, doubling the distance each step.
        inner = np.arange(len(kinds[0]), len(kind))
        for _ in range((len(generations) - 2).bit_length()):
            rank_pairs = rank[inner] * len(rank) + rank[ancestor[inner]]
            pair_order = np.argsort(rank_pairs)
            inner = inner[pair_order]
            rank[inner] += run_starts(
                run_start_mask(rank_pairs[pair_order])
            ) - run_starts(run_start_mask(rank[inner]))
            ancestor = ancestor[ancestor]
        order[kind[order] == INNER] = inner
        rows[ORIGIN, inner] = rank[inner]
        return rows.take(order, axis=1), kind[order]


class _NamingScan(_InductionScan):
    """Ranks suffixes by their prefix up to the next LMS position; equal substrings get equal ranks."""

    fields = 3

    def may_tie(self, origins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        return ~run_start_mask(origins)

    def run(self) -> Blocks:
        """Yield the position and rank of each induced suffix that ends an induction chain."""
        prev_group, prev_rank = None, 0
        for rows, kinds, min_queued_key in self.batches():
            is_new_rank = (
                run_start_mask(rows[KEY])
                | run_start_mask(kinds)
                | run_start_mask(rows[ORIGIN])
            )
            is_new_rank[0] = prev_group != (rows[KEY, 0], kinds[0], rows[ORIGIN, 0])
            ranks = prev_rank + np.cumsum(is_new_rank, dtype=self.dtype)
            prev_group = (rows[KEY, -1], kinds[-1], rows[ORIGIN, -1])
            prev_rank = ranks[-1]

            inducer_idx, keys = self.inducers(rows, kinds)
            chain_ends = (kinds != SEED) & (rows[POSITION] > 0)
            chain_ends[inducer_idx] = False
            inducer_idx, keys = _sort_pending_inducers(
                inducer_idx, keys, min_queued_key
            )
            self.queue.push(
                np.stack((keys, rows[POSITION, inducer_idx] - 1, ranks[inducer_idx]))
            )
            if len(chain_ends := np.flatnonzero(chain_ends)):
                yield rows[POSITION, chain_ends], ranks[chain_ends]


class _LcpScan(_InductionScan):
    """Sorts full suffixes and derives their LCP values from those of the inducing suffixes."""

    fields = 5

    def __init__(
        self,
        text: np.ndarray,
        spill: SpillManager,
        bucket_bounds: np.ndarray,
        sign: int,
        cap: int,
    ) -> None:
        super().__init__(text, spill, bucket_bounds, sign)
        self.cap = cap
        self.batch_minima = [0]

    def may_tie(self, origins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        return kinds == INNER

    def plant(self, reversed_seeds: Blocks) -> None:
        """Load the seed suffixes, which arrive in reverse scan order."""
        for positions, lcp in reversed_seeds:
            rows = self.tuples(positions)
            rows[TAIL] = lcp
            self.seeds.push(rows[:, ::-1], in_front=True)

    def run(self, with_seeds: bool) -> Blocks:
        """Yield each suffix's position and its LCP with the previous suffix."""
        prev_row = self.tuples(np.array([0]), self.bounds[:1] - 1)
        prev_kind = np.int8([SEED])
        for rows, kinds, min_queued_key in self.batches():
            lcp = self._shared(
                np.hstack((prev_row, rows)), np.hstack((prev_kind, kinds))
            )
            prev_row, prev_kind = rows[:, -1:], kinds[-1:]
            self._induce(
                rows,
                lcp,
                *_sort_pending_inducers(*self.inducers(rows, kinds), min_queued_key),
            )
            self.batch_minima.append(lcp.min())
            selection = slice(None) if with_seeds else kinds != SEED
            yield rows[POSITION][selection], lcp[selection]

    def _shared(self, rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Compute the LCP length of each pair of adjacent suffixes."""
        left, right = rows[:, :-1], rows[:, 1:]
        same_key = left[KEY] == right[KEY]
        is_derivable = (kinds[:-1] == kinds[1:]) & (kinds[1:] != INNER)
        lcp = np.where(kinds[1:] == SEED, left[TAIL], right[HEAD] + 1) * same_key

        cross_batch = np.flatnonzero(
            same_key & is_derivable & (left[ORIGIN] != right[ORIGIN])
        )
        if len(cross_batch):
            minima = np.array(self.batch_minima)
            gap_minima = range_minima(
                minima,
                left[ORIGIN, cross_batch] + 1,
                right[ORIGIN, cross_batch],
                self.cap,
            )
            lcp[cross_batch] = np.minimum(
                lcp[cross_batch], np.minimum(left[TAIL, cross_batch], gap_minima) + 1
            )
        if len(compare_idx := np.flatnonzero(same_key & ~is_derivable)):
            pairs = left[POSITION, compare_idx], right[POSITION, compare_idx]
            lcp[compare_idx] = common_prefix_lengths(self.text, *pairs, self.cap)
        return np.minimum(lcp, self.cap)

    def _induce(
        self,
        rows: np.ndarray,
        lcp: np.ndarray,
        inducer_idx: np.ndarray,
        keys: np.ndarray,
    ) -> None:
        if not len(inducer_idx):
            return
        induced = self.tuples(rows[POSITION, inducer_idx] - 1, keys)
        range_starts = np.where(run_start_mask(keys), 0, np.roll(inducer_idx, 1) + 1)
        induced[ORIGIN] = len(self.batch_minima)
        induced[HEAD] = range_minima(lcp, range_starts, inducer_idx + 1, self.cap)
        induced[TAIL] = np.minimum.accumulate(np.append(lcp, self.cap)[::-1])[::-1][
            inducer_idx + 1
        ]
        self.queue.push(induced)


def _sort_pending_inducers(
    inducer_idx: np.ndarray, keys: np.ndarray, min_key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort inducers by induced key, dropping those already processed within their own batch."""
    order = stable_argsort(keys)[np.count_nonzero(keys < min_key) :]
    return inducer_idx[order], keys[order]


def _find_lms_positions(text: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value has just decreased and will next increase."""
    change_points = np.empty(0, np.int64)
    for start in range(0, len(text), block_size):
        symbols = text[start : start + block_size + 1]
        change_points = np.concatenate(
            (
                change_points[-1:],
                start + 1 + np.flatnonzero(symbols[1:] != symbols[:-1]),
            )
        )
        is_increase = text[change_points] > text[change_points - 1]
        yield change_points[:-1][~is_increase[:-1] & is_increase[1:]]


def _name_lms_substrings(
    text: np.ndarray, spill: SpillManager, bucket_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the LMS positions, the names of their substrings, and bucket bounds for those names."""
    dtype = get_index_dtype(len(text))
    lms_positions = spill.array(_find_lms_positions(text, spill.block), dtype)
    ascending, descending = (
        _NamingScan(text, spill, bucket_bounds, sign) for sign in (1, -1)
    )
    for start in range(0, len(lms_positions), spill.block):
        rows = ascending.tuples(lms_positions[start : start + spill.block])
        ascending.seeds.push(rows.take(stable_argsort(rows[KEY]), axis=1))
    for positions, ranks in ascending.run():
        rows = np.stack((descending.keys_at(positions), positions, ranks))
        descending.seeds.push(rows[:, ::-1], in_front=True)

    name_bounds = {-len(text), 0}

    def generate_names() -> Iterator[np.ndarray]:
        n_seen = 0
        for positions, ranks in descending.run():
            # The name at the end of each block gets its own bucket, as it may be very frequent.
            for rank in ranks[(-n_seen - 1) % spill.block :: spill.block].tolist():
                name_bounds.update((-rank, 1 - rank))
            n_seen += len(ranks)
            yield np.stack((positions, -ranks))

    names = spill.array(
        (rows[1] for rows in sort_by_position(spill, generate_names(), len(text), 2)),
        dtype,
    )
    return lms_positions, names, np.array(sorted(name_bounds))


def _expand_reduced_suffixes(
    blocks: Iterable[tuple], text: np.ndarray, lms_positions: np.ndarray, cap: int
) -> Blocks:
    """Map sorted suffixes of the reduced string to positions and LCP lengths in the original text."""
    last_index = np.zeros(1, np.int64)
    for indices, reduced_lcp in blocks:
        prev_indices = np.concatenate((last_index, indices[:-1]))
        last_index = indices[-1:]
        positions = lms_positions[indices]
        left = lms_positions[indices + reduced_lcp]
        right = lms_positions[prev_indices + reduced_lcp]
        base_lcp = np.minimum(left - positions, cap)
        yield positions, base_lcp + common_prefix_lengths(
            text, left, right, cap - base_lcp
        )
