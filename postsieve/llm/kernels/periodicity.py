"""Find all maximal periodic runs in integer sequences.

A run spans at least two periods, so each of its words occurs in it at least twice. A singleton (a
word that occurs only once in a segment) therefore belongs to no run, and the segment can be split
there. Splitting creates new singletons in the subsegments, so ordinary prose is fully pruned after
a few passes. Only the remaining segments are scanned at each lag. No hashing is used, so the result
is exact.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from postsieve.llm.kernels.ragged import (
    Ragged,
    partition_by_size,
    lengths_to_offsets,
    concat_ranges,
)

# A sequence such as 1 2 1 3 2 4 3 shrinks only at its ends in each vectorized pass. Segments that
# have not converged after this many passes are split sequentially, in O(n log n) steps.
ARRAY_PASSES = 24
_PROBE_BATCH_SIZE = 1 << 19


def find_runs(words: Ragged, min_length: int) -> np.ndarray:
    """Return all runs as three rows (start, length, period), sorted by start and then period.

    Starts are indices into `words.values`. Each run lies within one sequence, spans at least
    `min_length` words and two periods, and is reported once, with its smallest period.
    """
    starts, stops = find_candidate_segments(words, min_length)
    intervals = np.hstack(
        [*_find_periodic_intervals(words.values, starts, stops, min_length)]
    )
    # Deduplicate intervals found at several lags. The smallest lag is the period, and the others
    # are multiples of it.
    intervals = intervals[:, np.lexsort(intervals[::-1])]
    runs = intervals[:, np.diff(intervals[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_candidate_segments(words: Ragged, min_length: int) -> np.ndarray:
    """Return starts and stops of maximal singleton-free segments of at least `min_length` words."""
    before, after = _find_adjacent_occurrences(words.values)
    segments = np.stack([words.offsets[:-1], words.offsets[1:]])
    converged = []
    for _ in range(ARRAY_PASSES):
        starts, stops = segments = segments[:, segments[1] - segments[0] >= min_length]
        indices = Ragged.from_lengths(
            concat_ranges(starts, stops - starts), stops - starts
        )
        segment_ids = indices.row_numbers
        is_singleton = (before[indices.values] < starts[segment_ids]) & (
            after[indices.values] >= stops[segment_ids]
        )
        split_points = indices.values[is_singleton]
        needs_split = indices.count(is_singleton) > 0
        converged.append(segments[:, ~needs_split])
        segments = np.sort(
            np.hstack([segments[:, needs_split], [split_points + 1, split_points]])
        )
        if not segments.size:
            break
    remaining = list(
        _split_segments_sequentially(segments.T.tolist(), before, after, min_length)
    )
    return np.hstack([*converged, np.array(remaining, np.int64).reshape(-1, 2).T])


def _find_adjacent_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each value's previous and next occurrence.

    Missing occurrences are reported as -1 and `len(values)` respectively.
    """
    keys = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    repeats = np.flatnonzero(np.diff(keys >> 32) == 0)
    earlier = keys[repeats] & 0xFFFFFFFF
    later = keys[repeats + 1] & 0xFFFFFFFF
    before = np.full(len(values), -1)
    after = np.full(len(values), len(values))
    before[later], after[earlier] = earlier, later
    return before, after


def _split_segments_sequentially(
    segments: list[list[int]], before: np.ndarray, after: np.ndarray, min_length: int
) -> Iterator[list[int]]:
    """Split segments at singletons until none remain, dropping those shorter than `min_length`.

    Scanning from both ends makes the cost of each split proportional to its smaller side.
    """
    while segments:
        start, stop = segments.pop()
        if stop - start < min_length:
            continue
        index_pairs = zip(
            range(start, stop), range(stop - 1, (start + stop) // 2 - 1, -1)
        )
        singletons = (
            i
            for i in chain.from_iterable(index_pairs)
            if before[i] < start and after[i] >= stop
        )
        if (split_point := next(singletons, None)) is None:
            yield [start, stop]
        else:
            segments += [[start, split_point], [split_point + 1, stop]]


def _find_periodic_intervals(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield the start, length and lag of maximal periodic intervals of at least `min_length` words.

    Such an interval has `stride` consecutive words that equal the word one lag ahead, so probing
    every `stride` words finds it. A segment of n words takes about n log n probes across all lags.
    """
    sizes = stops - starts
    offsets = lengths_to_offsets(sizes + 1) + 1
    # Concatenate the segments, delimited by unique sentinels that never match.
    joined = -1 - np.arange(offsets[-1])
    joined[concat_ranges(offsets[:-1], sizes)] = values[concat_ranges(starts, sizes)]
    rank_tables = _build_prefix_doubling_tables(joined)

    segment_ids = np.repeat(np.arange(len(sizes)), sizes // 2)
    lags = concat_ranges(sizes * 0 + 1, sizes // 2)
    strides = np.maximum(lags, min_length - lags)
    n_probes = (sizes[segment_ids] - lags) // strides
    yield np.zeros((3, 0), np.int64)
    for batch_start, batch_stop in partition_by_size(n_probes, _PROBE_BATCH_SIZE):
        counts = n_probes[batch_start:batch_stop]
        scan_ids = np.repeat(np.arange(batch_start, batch_stop), counts)
        positions = (
            offsets[segment_ids[scan_ids]]
            + concat_ranges(counts * 0 + 1, counts) * strides[scan_ids]
            - 1
        )
        is_match = joined[positions] == joined[positions + lags[scan_ids]]
        scan_ids = scan_ids[is_match]
        positions = positions[is_match]
        lag = lags[scan_ids]
        stride = strides[scan_ids]
        segment_id = segment_ids[scan_ids]
        backward, forward = _longest_common_extensions(rank_tables, positions, lag)
        # Emit each interval only from its first probe to avoid duplicates.
        should_emit = (backward < stride) & (backward + forward >= stride)
        start = positions - backward - offsets[segment_id] + starts[segment_id]
        yield np.stack([start, backward + forward + lag, lag])[:, should_emit]


def _build_prefix_doubling_tables(values: np.ndarray) -> list[np.ndarray]:
    """Build rank tables. In table `k`, starts of equal windows of 2 ** k values share a rank."""
    tables = []
    while True:
        distinct, ranks = np.unique(values, return_inverse=True)
        if len(distinct) == len(values):
            return tables
        next_ranks = ranks.take(np.arange(len(ranks)) + (1 << len(tables)), mode="clip")
        tables.append(ranks.astype(np.int32))
        values = ranks * len(distinct) + next_ranks


def _longest_common_extensions(
    names: list[np.ndarray], positions: np.ndarray, lags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the backward and forward match lengths between `positions` and `positions + lags`.

    `names` holds the prefix-doubling rank tables. The forward length includes the position itself.
    """
    start, stop = positions.copy(), positions.copy()
    for level, table in reversed(list(enumerate(names))):
        step = 1 << level
        stop += step * (table[stop] == table[stop + lags])
        candidate_start = np.maximum(start - step, 0)
        start -= step * (table[candidate_start] == table[candidate_start + lags])
    return positions - start, stop - positions
