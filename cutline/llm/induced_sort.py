"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting (SA-IS).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix that follows an
L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, an ascending pass induces the order of all
L-type suffixes and a descending pass that of all S-type suffixes (Nong, Zhang and Chan, 2009). The LMS suffixes are
sorted by naming the LMS substrings and recursively sorting the reduced string, which is at most half as long.

As in Bingmann, Fischer and Osipov (2013), a pass never holds the full array in memory. It drains a disk-backed
priority queue of (position, LCP with the previous suffix) tuples and enqueues the tuples they induce. Symbols are
looked up in batches from columns, which are paged in from disk when they are large.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from cutline.llm.batches import changes, concat_ranges
from cutline.llm.spill import Lookup, SpillManager, bytes_at

# Each tuple is packed into one integer: the position in the high 32 bits and its payload in the low 32 bits.
_VALUE = _UNKNOWN = 2**32 - 1
MAX_BYTES = 2**31 - 1
_COMPARE_CHUNK_BYTES = 32
PADDING = np.zeros(_COMPARE_CHUNK_BYTES, np.uint8)

Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]


class ExternalBucketQueue:
    """A disk-backed monotone priority queue: pushed priorities must not be lower than the last one popped.

    Bucket i is a FIFO queue for priorities in `[bounds[i], bounds[i + 1])`. The caller must choose bounds so that
    each bucket either fits in one batch or holds a single priority.
    """

    def __init__(self, spill: SpillManager, bounds: np.ndarray, batch_size: int):
        self._spill = spill
        self._bounds = bounds
        self._batch = batch_size
        self._lanes = [deque() for _ in bounds[1:]]

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items, which must already be sorted by priority."""
        splits = np.searchsorted(priorities, self._bounds)
        for bucket in np.flatnonzero(np.diff(splits)).tolist():
            self._lanes[bucket].append(
                self._spill.put(items[splits[bucket] : splits[bucket + 1]])
            )

    def drain(self) -> Iterator[tuple[np.ndarray, range, int]]:
        """Yield batches from the lowest bucket, with its priority range and a lower bound on the queued priorities."""
        for bucket, blocks in enumerate(self._lanes):
            priorities = range(self._bounds[bucket], self._bounds[bucket + 1])
            while blocks:
                chunks, size = [], 0
                while blocks and size <= self._batch:
                    chunks.append(self._spill.take(blocks.popleft()))
                    size += len(chunks[-1])
                yield np.concatenate(chunks), priorities, (
                    priorities.start if blocks else priorities.stop
                )


class _Level(NamedTuple):
    """The string at one recursion level."""

    size: int
    # 2 * symbol, plus 1 for S-type suffixes; followed by padding.
    codes: Lookup
    # LMS positions, followed by `size` as a sentinel.
    valleys: Lookup
    lane_bounds: np.ndarray
    # Each symbol's byte offset in the original text, followed by the end offset; None at the top level.
    origins: Lookup | None

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions
            if self.origins is None
            else self.origins.take(positions).astype(np.int64)
        )

    def priorities(self, positions: np.ndarray, downward: bool) -> np.ndarray:
        """Return first-symbol sort keys: even for suffixes this pass induces, odd for others and negative positions."""
        codes = self.codes.take(positions, mode="clip").astype(np.int32)
        codes[positions < 0] = not downward
        return ~codes if downward else codes


class _Batch(NamedTuple):
    """A batch of consecutive suffixes from an induction pass."""

    positions: np.ndarray
    values: np.ndarray
    is_induced: np.ndarray
    # True where the suffix starting one position earlier has the opposite type (L or S).
    ends_slope: np.ndarray


def _stable_argsort(priorities: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using radix sort for a narrow range and packed (priority, index) keys otherwise."""
    if len(priorities) and (key_range := np.ptp(priorities)) < 2**16:
        return np.argsort(
            (priorities - priorities.min()).astype(np.min_scalar_type(key_range)),
            kind="stable",
        )
    return np.sort(priorities.astype(np.int64) << 31 | np.arange(len(priorities))) & (
        2**31 - 1
    )


def _common_prefix_lengths(
    column: Lookup, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of byte offsets into a padded column, capped at `limits`."""
    lcp, active, offset = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(limits > 0),
        np.int64(0),
    )
    while len(active):
        lhs, rhs = (
            bytes_at(column, side.take(active) + offset, _COMPARE_CHUNK_BYTES)
            for side in (left, right)
        )
        mismatch_bits = np.packbits(lhs != rhs, bitorder="little").view("<u4")
        lcp[active] = offset + np.bitwise_count(~mismatch_bits & (mismatch_bits - 1))
        offset += _COMPARE_CHUNK_BYTES
        active = active.compress((mismatch_bits == 0) & (limits.take(active) > offset))
    return np.minimum(lcp, limits)


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over the index ranges `(left, right]` using a sparse table."""
    powers = np.frexp((right - left).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for power in range(len(table) - 1):
        np.minimum(
            table[power, : -(2**power)],
            table[power, 2**power :],
            out=table[power + 1, : -(2**power)],
        )
    row_offsets = powers * len(values) + 1
    flat_table = table.ravel()
    return np.minimum(
        flat_table.take(row_offsets + left),
        flat_table.take(row_offsets + right - (1 << powers)),
    )


class SuffixSorter:
    """Sort the suffixes of a text that ends with `PADDING`, computing LCP lengths up to `max_lcp` bytes.

    Batches hold about `batch_size` suffixes. The default is proportional to the square root of the text size.
    """

    def __init__(
        self,
        text: Lookup,
        max_lcp: int,
        spill: SpillManager,
        batch_size: int | None = None,
    ):
        self.size = len(text) - len(PADDING)
        if self.size > MAX_BYTES:
            raise ValueError(f"a shard may hold {MAX_BYTES} bytes, not {self.size}")
        self.batch = batch_size or max(2**13, 32 * math.isqrt(self.size))
        self._text = text
        self._longest = max_lcp
        self._spill = spill

    def descending(self) -> Suffixes:
        """Yield batches of positions in descending suffix order, with each suffix's LCP with the previous one."""
        if self.size:
            symbols = self._text[: self.size]
            counts = sum(
                np.bincount(chunk, minlength=256) for chunk in self._parts(symbols)
            )
            splitters = np.searchsorted(
                np.cumsum(counts), np.arange(self.batch, self.size, self.batch), "right"
            )
            yield from self._sort(self._level(symbols, 256, splitters, None))

    def in_order(self, tuples: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
        """Sort packed tuples by their high 32 bits, which must be unique and less than `size`."""
        queue = ExternalBucketQueue(
            self._spill, np.arange(0, size + self.batch, self.batch), self.batch
        )
        for chunk in map(np.sort, tuples):
            queue.push(chunk >> 32, chunk)
        return (np.sort(chunk) for chunk, _, _ in queue.drain())

    def _parts(self, array: Lookup) -> Iterator[np.ndarray]:
        return (
            array[start : start + self.batch].astype(np.int64)
            for start in range(0, len(array), self.batch)
        )

    def _backwards(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        return map(
            self._spill.take,
            reversed([self._spill.put(chunk) for chunk in chunks if len(chunk)]),
        )

    def _level(
        self,
        symbols: Lookup,
        alphabet_size: int,
        splitters: np.ndarray,
        byte_offsets: Lookup | None,
    ) -> _Level:
        """Build a recursion level by classifying suffixes as L-type or S-type from right to left.

        `splitters` are the symbols at the batch boundaries in sorted order.
        """
        code_dtype = np.min_scalar_type(2 * alphabet_size)
        spill = self._spill
        code_blocks, lms_blocks, next_sign = [], [], -1
        for start in reversed(range(0, len(symbols), self.batch)):
            chunk = symbols[start : start + self.batch + 1].astype(np.int64)
            diffs = np.append(np.diff(chunk), next_sign)
            run_ends = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
            next_sign = 1 if is_s_type[0] else -1
            code_blocks.append(
                spill.put((2 * chunk + is_s_type)[: self.batch].astype(code_dtype))
            )
            lms_blocks.append(
                spill.put(
                    (
                        start + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
                    ).astype(np.int32)
                )
            )
        return _Level(
            len(symbols),
            spill.column(
                chain(
                    map(spill.take, reversed(code_blocks)), [PADDING.astype(code_dtype)]
                )
            ),
            spill.column(
                chain(
                    map(spill.take, reversed(lms_blocks)),
                    [np.array([len(symbols)], np.int32)],
                )
            ),
            np.unique(
                np.concatenate(
                    [
                        [0, 2 * alphabet_size],
                        *(2 * splitters + step for step in range(3)),
                    ]
                )
            ),
            byte_offsets,
        )

    def _sort(self, level: _Level) -> Suffixes:
        def reverse_and_pack(suffixes: Suffixes) -> Iterator[np.ndarray]:
            """Pack suffixes in reverse order, shifting each LCP to the other suffix of its adjacent pair."""
            return self._backwards(
                pos[::-1] << 32 | np.append(_UNKNOWN, lcp[:0:-1])
                for pos, lcp in suffixes
            )

        if len(level.valleys) > 2:
            reduced_suffixes = self._sort(self._reduce(level))
            sorted_lms = reverse_and_pack(
                (level.valleys[pos].astype(np.int64), lcp)
                for pos, lcp in reduced_suffixes
            )
        else:
            sorted_lms = (
                pos << 32 | _UNKNOWN for pos in self._parts(level.valleys[:-1])
            )
        seeds = chain([np.array([(level.size - 1) << 32 | _UNKNOWN])], sorted_lms)
        ascending = self._sweep(level, seeds, downward=False, measure=True)
        l_suffixes = reverse_and_pack(
            (b.positions[b.is_induced], b.values[b.is_induced]) for b in ascending
        )
        return (
            (b.positions, b.values)
            for b in self._sweep(level, l_suffixes, downward=True, measure=True)
        )

    def _reduce(self, level: _Level) -> _Level:
        """Build the reduced string by replacing each LMS substring with an order-preserving integer name."""
        n_lms, splitters = len(level.valleys) - 1, []
        itemsize = level.codes.itemsize

        def name_lms_substrings() -> Iterator[np.ndarray]:
            last_name = n_lms
            n_seen = 0
            prev_index = n_lms - 1
            for lms_indices in filter(len, self._sorted_stretches(level)):
                indices_with_prev = np.append(prev_index, lms_indices)
                starts = level.valleys[indices_with_prev].astype(np.int64) * itemsize
                lengths = (
                    level.valleys[indices_with_prev + 1].astype(np.int64) + 1
                ) * itemsize - starts
                # The last LMS substring extends to the end of the text, so it is always unique.
                lengths[indices_with_prev == n_lms - 1] = 0
                limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
                is_new = (limits == 0) | (
                    _common_prefix_lengths(level.codes, starts[1:], starts[:-1], limits)
                    < limits
                )
                names = last_name - np.cumsum(is_new)
                splitters.extend(names[(-n_seen - 1) % self.batch :: self.batch])
                last_name = names[-1]
                n_seen = n_seen + len(names)
                prev_index = lms_indices[-1]
                yield lms_indices << 32 | names

        symbols = self._spill.column(
            chunk.astype(np.uint32)
            for chunk in self.in_order(name_lms_substrings(), n_lms)
        )
        byte_offsets = self._spill.column(
            level.offsets(chunk).astype(np.int32)
            for chunk in self._parts(level.valleys)
        )
        return self._level(symbols, n_lms, np.array(splitters, np.int64), byte_offsets)

    def _sorted_stretches(self, level: _Level) -> Iterator[np.ndarray]:
        """Yield LMS substring indices in descending substring order.

        Runs two induction passes seeded with the unsorted LMS positions, carrying their indices as the payload.
        """

        def generate_seeds() -> Iterator[np.ndarray]:
            yield np.array([(level.size - 1) << 32 | len(level.valleys) - 1])
            for chunk_index, positions in enumerate(self._parts(level.valleys[:-1])):
                order = _stable_argsort(level.priorities(positions, downward=False))
                yield positions[order] << 32 | order + chunk_index * self.batch

        def select_type_boundaries(batches: Iterator[_Batch]) -> Iterator[np.ndarray]:
            return (
                (b.positions << 32 | b.values)[b.is_induced & b.ends_slope]
                for b in batches
            )

        leftmost_l_tuples = select_type_boundaries(
            self._sweep(level, generate_seeds(), downward=False, measure=False)
        )
        descending_seeds = self._backwards(chunk[::-1] for chunk in leftmost_l_tuples)
        for lms_tuples in select_type_boundaries(
            self._sweep(level, descending_seeds, downward=True, measure=False)
        ):
            yield (lms_tuples[lms_tuples >> 32 > 0] & _VALUE) - 1

    def _sweep(
        self, level: _Level, seeds: Iterable[np.ndarray], downward: bool, measure: bool
    ) -> Iterator[_Batch]:
        """Run one induction pass, yielding the seeds and all induced suffixes in sorted order.

        If `measure` is true, payloads are LCP lengths; otherwise each induced tuple inherits its source's payload.
        """
        queue = ExternalBucketQueue(
            self._spill,
            -level.lane_bounds[::-1] if downward else level.lane_bounds,
            self.batch,
        )
        for tuples in seeds:
            queue.push(level.priorities(tuples >> 32, downward), tuples)
        prev_pos = level.size
        for tuples, bucket_range, frontier in queue.drain():
            if len(bucket_range) == 1:
                keys = np.full(len(tuples), bucket_range.start, np.int32)
            else:
                keys = level.priorities(tuples >> 32, downward)
                order = _stable_argsort(keys)
                tuples = tuples.take(order)
                keys = keys.take(order)
            pred_keys = level.priorities((tuples >> 32) - 1, downward)
            is_source = pred_keys & 1 == 0

            if len(roots := np.flatnonzero(is_source & (pred_keys < frontier))):
                early_tuples, is_chain_end = self._induce_early(
                    level, downward, tuples[roots], frontier
                )
                early_keys, early_pred_keys = (
                    level.priorities((early_tuples >> 32) - lag, downward)
                    for lag in (0, 1)
                )
                is_source[roots] = False
                slots = np.searchsorted(keys, early_keys, "right")
                tuples = np.insert(
                    tuples, slots, early_tuples | _UNKNOWN if measure else early_tuples
                )
                keys = np.insert(keys, slots, early_keys)
                pred_keys = np.insert(pred_keys, slots, early_pred_keys)
                is_source = np.insert(
                    is_source, slots, is_chain_end & (early_pred_keys & 1 == 0)
                )

            positions, values = tuples >> 32, tuples & _VALUE
            sources = np.flatnonzero(is_source)
            sources = sources.take(_stable_argsort(pred_keys.take(sources)))
            priorities = pred_keys.take(sources)
            induced = positions.take(sources) - 1
            if measure:
                self._measure(
                    level,
                    positions,
                    values,
                    np.flatnonzero(changes(keys) | (values == _UNKNOWN)),
                    prev_pos,
                )
                induced_values = self._carry(
                    level, values, sources, induced, priorities
                )
            else:
                induced_values = values.take(sources)
            queue.push(priorities, induced << 32 | induced_values)
            prev_pos = positions[-1]
            yield _Batch(positions, values, keys & 1 == 0, pred_keys & 1 == 1)

    def _measure(
        self,
        level: _Level,
        positions: np.ndarray,
        lcp: np.ndarray,
        idx: np.ndarray,
        prev_pos: int,
    ) -> None:
        """Fill in `lcp` by direct byte comparison where it was not induced, including for the batch's first suffix."""
        left = level.offsets(np.append(prev_pos, positions[idx[1:] - 1]))
        right = level.offsets(positions[idx])
        limits = np.minimum(self._longest, self.size - np.maximum(left, right))
        lcp[idx] = _common_prefix_lengths(self._text, left, right, limits)

    def _carry(
        self,
        level: _Level,
        lcp: np.ndarray,
        sources: np.ndarray,
        induced: np.ndarray,
        priorities: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP lengths of induced suffixes (Fischer, 2011).

        For adjacent suffixes with the same first symbol, the LCP is that symbol's length plus the LCP of their sources.
        """
        induced_lcp = np.full(len(sources), _UNKNOWN)
        idx = np.flatnonzero(~changes(priorities))
        symbol_bytes = (
            1
            if level.origins is None
            else level.offsets(induced[idx] + 1) - level.offsets(induced[idx])
        )
        induced_lcp[idx] = np.minimum(
            self._longest,
            symbol_bytes + _range_minima(lcp, sources[idx - 1], sources[idx]),
        )
        return induced_lcp

    def _induce_early(
        self, level: _Level, downward: bool, roots: np.ndarray, frontier: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted induced tuples that precede everything in the queue, and a mask marking chain ends.

        Enqueuing them would cost one batch per symbol of a run such as `aaaa`. Instead, their induction chains are
        expanded eagerly and sorted by prefix doubling.
        """
        lengths = np.ones(len(roots), np.int64)
        active = np.arange(len(roots))
        stride = 1
        while len(active) and lengths.sum() <= self.batch:
            lookahead = ((roots[active] >> 32) - lengths[active])[:, None] - np.arange(
                1, stride + 1
            )
            priorities = level.priorities(np.maximum(lookahead, -1), downward)
            steps = np.logical_and.accumulate(
                (priorities & 1 == 0) & (priorities < frontier), axis=1
            ).sum(axis=1)
            lengths[active] += steps
            active = active[steps == stride]
            stride = 2 * stride

        root_ids = np.repeat(np.arange(len(roots)), lengths + 1)
        steps = concat_ranges(lengths + 1)
        tuples = roots[root_ids] - (steps << 32)
        keys = level.priorities(tuples >> 32, downward) * np.int64(
            len(roots) + 1
        ) + np.where(steps, len(roots), root_ids)
        for power in range(int(lengths.max()).bit_length()):
            ranks = np.unique(keys, return_inverse=True)[1]
            keys = (
                ranks * len(ranks)
                + ranks[np.arange(len(ranks)) - np.minimum(steps, 2**power)]
            )
        order = np.argsort(keys)
        order = order[steps[order] > 0]
        return tuples[order], steps[order] == lengths[root_ids[order]]
