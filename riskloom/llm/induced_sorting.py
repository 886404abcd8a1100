"""Suffix array and LCP (longest common prefix) array construction by induced sorting with external priority queues.

This follows SA-IS by Nong, Zhang and Chan (2009), with LCP values induced as in Fischer (2011) and
buckets replaced by priority queues as in Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if
it sorts before the next suffix and *L-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type
suffix that follows an L-type one. Sorted LMS suffixes induce the order of the L-type suffixes in an
ascending scan, and those induce the S-type suffixes in a descending scan. The LMS suffixes are sorted
by recursing on a text of at most half the length. Identifiers use ``small`` for S-type, ``large`` for
L-type and ``valleys`` for LMS positions.

A queue entry holds a suffix's position and its LCP with its neighbour; its priority is its rank in the
scan, which is derived from the symbol counts. Ready entries are popped and induced as one vectorized
batch. The queues are stored on disk, while the text and a few compact auxiliary arrays stay in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.spill_queue import MAX_POP, SpillQueue

# Suffix positions, and the LCP of each suffix with the previous one in the stream.
SuffixBlock = tuple[np.ndarray, np.ndarray]

# Queue entry layout: the LCP in the low 16 bits, then a seed flag bit, then the suffix position.
_SEED, _POSITION_SHIFT = 1 << 16, 17
MAX_PREFIX = _SEED - 2
# Sentinel for an unset scan index. Scan indices start at 0, and -1 is reserved for the empty suffix.
_NEVER = -2


def sort_suffixes(
    text: np.ndarray, limit: int, queue_factory: Callable[[int], SpillQueue]
) -> Iterator[SuffixBlock]:
    """Yield the suffixes of a text of non-negative symbols as blocks, in descending order.

    LCP values are capped at ``limit``. ``queue_factory`` creates a queue of a given size.
    """
    if not 0 < limit <= MAX_PREFIX:
        raise ValueError(
            f"Common prefixes can be counted up to a limit between 1 and {MAX_PREFIX}."
        )
    if len(text):
        level = _RecursionLevel(text, limit, queue_factory)
        yield from level.induce(*level.sorted_valleys(), with_prefixes=True)


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of suffixes, capped at ``max_lengths``, comparing eight bytes at a time."""
    max_lengths = np.minimum(max_lengths, len(text) - np.maximum(left, right))
    stride = 8 // text.itemsize
    windows = np.ndarray(
        len(text), "<u8", text.tobytes() + bytes(8), strides=text.itemsize
    )
    lengths = np.zeros(len(left), np.int32)
    active = np.flatnonzero(max_lengths > 0)
    depth = 0
    while len(active):
        diff_bits = (
            windows[depth:][left.take(active)] ^ windows[depth:][right.take(active)]
        )
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - 1) // (
            8 * text.itemsize
        )
        depth += stride
        active = active[(diff_bits == 0) & (max_lengths.take(active) > depth)]
    return np.minimum(lengths, np.maximum(max_lengths, 0))


class _RecursionLevel:
    """The text at one recursion level, with its suffixes classified as S-type or L-type."""

    def __init__(
        self, text: np.ndarray, limit: int, queue_factory: Callable[[int], SpillQueue]
    ) -> None:
        self.text = text
        self.limit = limit
        self.new_queue = queue_factory
        self.symbols = int(text.max()) + 1
        self.is_small = np.empty(len(text), bool)
        self.run = np.empty(len(text), np.uint16)
        self.counts = np.zeros((2, self.symbols), np.int64)
        for low in reversed(range(0, len(text), 8 * MAX_POP)):
            self._classify(low, min(low + 8 * MAX_POP, len(text)))
        self.valleys = (
            np.flatnonzero(self.is_small[1:] > self.is_small[:-1]) + 1
        ).astype(np.int32)

    def _classify(self, low: int, high: int) -> None:
        """Compute suffix types, symbol counts and run lengths for ``low:high``, once ``high:`` is classified."""
        chunk = self.text[low:high]
        offsets = find_run_offsets(chunk)
        symbols = chunk[offsets[:-1]]
        lengths = np.diff(offsets)
        ends = offsets[1:]
        is_s_type = np.append(symbols[:-1] < symbols[1:], False)
        if high < len(self.text):
            run_continues = chunk[-1] == self.text[high]
            is_s_type[-1] = (
                self.is_small[high] if run_continues else chunk[-1] < self.text[high]
            )
            ends[-1] += self.run[high] * run_continues
        self.is_small[low:high] = is_s_type.repeat(lengths)
        self.run[low:high] = np.minimum(
            ends.repeat(lengths) - np.arange(len(chunk)), self.limit
        )
        np.add.at(self.counts.ravel(), is_s_type * self.symbols + symbols, lengths)

    def sorted_valleys(self) -> SuffixBlock:
        """Return the LMS suffixes in descending order, with their LCP values."""
        lms_positions = self.valleys
        if len(lms_positions) < 2:
            return lms_positions, np.zeros(len(lms_positions), np.uint16)
        order, ranks = self._named_stretches()
        if ranks[order[0]] == len(lms_positions) - 1:
            reduced_lcp = 0
        else:
            blocks = sort_suffixes(ranks, self.limit, self.new_queue)
            order, reduced_lcp = map(
                np.concatenate,
                zip(*((pos.astype(np.int32), lcp) for pos, lcp in blocks)),
            )
        positions = lms_positions[order]
        lcp = lms_positions[order + reduced_lcp] - positions
        matched = lcp[1:]
        lcp[1:] += common_prefix_lengths(
            self.text,
            positions[1:] + matched,
            positions[:-1] + matched,
            self.limit - matched,
        )
        return positions, np.minimum(lcp, self.limit).astype(np.uint16)

    def _named_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the descending order of the LMS substrings and their dense ranks (equal substrings share a rank)."""
        text, lms_positions = self.text, self.valleys
        lms_index = np.full(len(text) // 2 + 1, -1, np.int32)
        lms_index[lms_positions >> 1] = np.arange(len(lms_positions), dtype=np.int32)
        by_symbol = lms_positions[np.argsort(text[lms_positions], kind="stable")[::-1]]
        is_lms = np.append(False, self.is_small[1:] > self.is_small[:-1])
        induced = self.induce(
            by_symbol, np.zeros(len(lms_positions), np.uint16), with_prefixes=False
        )
        order = np.concatenate(
            [lms_index.take(pos.compress(is_lms.take(pos)) >> 1) for pos, _ in induced]
        )
        positions = lms_positions[order]
        lengths = (np.diff(lms_positions, append=np.int32(len(text))) + 1)[order]
        max_lengths = lengths[1:] * (lengths[1:] == lengths[:-1])
        changes = np.cumsum(
            common_prefix_lengths(text, positions[1:], positions[:-1], max_lengths)
            != lengths[1:],
            dtype=np.int32,
        )
        ranks = np.empty(len(lms_positions), np.int32)
        ranks[order] = changes[-1] - np.append(np.int32(0), changes)
        return order, ranks

    def induce(
        self, lms_positions: np.ndarray, lcp: np.ndarray, with_prefixes: bool
    ) -> Iterator[SuffixBlock]:
        """Induce the descending order of all suffixes from LMS suffixes given in descending order."""
        seeds = (
            (lms_positions[low : low + MAX_POP], lcp[low : low + MAX_POP])
            for low in range(0, len(lms_positions), MAX_POP)
        )
        ascending = self._scan(
            seeds,
            np.bincount(self.text[lms_positions], minlength=self.symbols),
            False,
            with_prefixes,
        )
        return _coalesce_blocks(
            self._scan(
                map(self._large, _coalesce_blocks(ascending)),
                self.counts[0],
                True,
                with_prefixes,
            )
        )

    def _large(self, block: SuffixBlock) -> SuffixBlock:
        (l_type_indices,) = (~self.is_small.take(block[0])).nonzero()
        return block[0].take(l_type_indices), block[1].take(l_type_indices)

    def _scan(
        self,
        seeds: Iterable[SuffixBlock],
        seed_counts: np.ndarray,
        s_type: bool,
        with_prefixes: bool,
    ) -> Iterator[SuffixBlock]:
        """Merge the seeds, given in reverse scan order, with the S-type or L-type suffixes they induce.

        Within each symbol's bucket, the scan visits the induced suffixes before the seeds.
        """
        text, direction = self.text, -1 if s_type else 1
        keys = self.symbols - 1 - text if s_type else text
        induced_counts = self.counts[int(s_type)][::direction]
        seed_counts = seed_counts[::direction]
        cumulative_induced = np.cumsum(induced_counts)
        bucket_heads = (
            cumulative_induced - induced_counts + np.cumsum(seed_counts) - seed_counts
        )
        remaining = int(seed_counts.sum())
        queue = self.new_queue(int(cumulative_induced[-1]) + remaining)
        for positions, lcp in seeds:
            positions, lcp, remaining = (
                positions[::-1].astype(np.int64),
                lcp[::-1],
                remaining - len(positions),
            )
            priorities = cumulative_induced.take(keys.take(positions)) + np.arange(
                remaining, remaining + len(positions)
            )
            queue.push(priorities, positions << _POSITION_SHIFT | _SEED | lcp)
        if not s_type:
            # The empty suffix sorts first and induces the last suffix of the text.
            queue.push(
                bucket_heads[text[-1:]], np.array([len(text) - 1 << _POSITION_SHIFT])
            )
            bucket_heads[text[-1]] += 1
        return self._drain(queue, keys, bucket_heads, s_type, with_prefixes)

    def _drain(
        self,
        queue: SpillQueue,
        keys: np.ndarray,
        bucket_heads: np.ndarray,
        s_type: bool,
        with_prefixes: bool,
    ) -> Iterator[SuffixBlock]:
        """Drain the queue, pushing each suffix's predecessor to its bucket head if it has the type being induced."""
        target_buckets = np.full(len(keys), -1, np.min_scalar_type(-self.symbols))
        np.copyto(
            target_buckets[1:], keys[:-1], "unsafe", where=self.is_small[:-1] == s_type
        )
        lcp_tracker = _LcpTracker(self, s_type) if with_prefixes else None
        while len(popped := queue.pop()):
            positions = popped >> _POSITION_SHIFT
            lcp = (
                lcp_tracker.of_popped(popped)
                if lcp_tracker
                else np.zeros(len(positions), np.uint16)
            )
            buckets = target_buckets.take(positions)
            (sources,) = (buckets >= 0).nonzero()
            if len(sources):
                packed = buckets.take(sources).astype(np.int64) << 32 | sources
                packed.sort()
                buckets = packed >> 32
                sources = packed & 0xFFFFFFFF
                group_offsets = find_run_offsets(buckets)
                group_starts = group_offsets[:-1]
                group_sizes = group_offsets[1:] - group_offsets[:-1]
                buckets = buckets.take(group_starts)
                entries = positions.take(sources) - 1 << _POSITION_SHIFT
                priorities = bucket_heads.take(buckets)
                if lcp_tracker:
                    entries |= lcp_tracker.of_induced(
                        lcp, sources, buckets, group_offsets
                    )
                queue.push(
                    (priorities - group_starts).repeat(group_sizes)
                    + np.arange(len(sources)),
                    entries,
                )
                bucket_heads[buckets] = priorities + group_sizes
            if lcp_tracker:
                lcp_tracker.advance(lcp)
            yield positions, lcp


class _LcpTracker:
    """Tracks LCP values during one scan.

    The LCP of two suffixes induced consecutively into a bucket is one more than the LCP of the suffixes
    that induced them, which is the range minimum of the LCP values scanned between those two.
    """

    def __init__(self, level: _RecursionLevel, s_type: bool) -> None:
        self.level = level
        self.scanned = 0
        self.previous = np.array([_SEED])
        self.last_push = np.full(level.symbols, _NEVER)
        self.last_seen = np.full(level.limit + 1, _NEVER)
        if not s_type:
            self.last_push[level.text[-1]] = -1

    def of_popped(self, popped: np.ndarray) -> np.ndarray:
        """Return the LCP values of popped entries. An induced entry stores its own LCP; a seed stores the next seed's."""
        entries, self.previous = np.concatenate([self.previous, popped]), popped[-1:]
        stored_lcp = entries.astype(np.uint16)
        is_seed = (entries & _SEED).astype(bool)
        lcp = np.where(is_seed[1:], stored_lcp[:-1], stored_lcp[1:])
        # At the L/S boundary within a bucket, the common prefix is just a run of the bucket's symbol.
        (boundaries,) = (is_seed[1:] > is_seed[:-1]).nonzero()
        text = self.level.text
        run_lengths = self.level.run
        before = entries.take(boundaries) >> _POSITION_SHIFT
        after = popped.take(boundaries) >> _POSITION_SHIFT
        lcp[boundaries] = np.minimum(
            run_lengths.take(before), run_lengths.take(after)
        ) * (text.take(before) == text.take(after))
        return lcp

    def of_induced(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        buckets: np.ndarray,
        group_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP values of the suffixes induced by ``sources``, which must be grouped by bucket."""
        group_starts = group_offsets[:-1]
        minima = np.empty(len(sources), np.int64)
        minima[1:] = np.minimum.reduceat(np.concatenate([lcp[1:], lcp[:1]]), sources)[
            :-1
        ]
        last_push = self.last_push.take(buckets)
        prior_minima = np.maximum.accumulate(self.last_seen).searchsorted(
            last_push, "right"
        )
        prior_minima[last_push == _NEVER] = -1
        minima[group_starts] = np.minimum(
            prior_minima, np.minimum.accumulate(lcp).take(sources.take(group_starts))
        )
        self.last_push[buckets] = self.scanned + sources.take(group_offsets[1:] - 1)
        return np.minimum(minima + 1, self.level.limit)

    def advance(self, lcp: np.ndarray) -> None:
        """Record the latest scan index of each LCP value, for range minimum queries that span earlier batches."""
        self.last_seen[lcp] = np.arange(self.scanned, self.scanned + len(lcp))
        self.scanned += len(lcp)


def _coalesce_blocks(blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
    """Concatenate consecutive blocks until they are large enough to amortize the overhead of array operations."""
    pending, count = [], 0
    for block in blocks:
        pending.append(block)
        count += len(block[0])
        if count >= MAX_POP:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, count = [], 0
    if pending:
        yield tuple(map(np.concatenate, zip(*pending)))
