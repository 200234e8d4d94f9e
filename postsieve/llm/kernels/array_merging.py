"""Vectorized byte-pair merging of multiple sequences stored as ragged arrays."""

from collections.abc import Sequence

import numpy as np

from postsieve.llm.kernels.ragged import Ragged, lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of `(left, right, merged)` symbol ids, ranked by input order or by `costs`.

    When costs are tied, the leftmost pair is merged first.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        costs: Sequence[float] | None = None,
    ):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = (
            np.arange(len(left))
            if costs is None
            else np.unique_inverse(costs).inverse_indices
        )
        order = np.argsort(left << 32 | right, kind="stable")
        self._pairs = np.append(-1, (left << 32 | right)[order])
        self._ranks = np.append(_NO_MERGE, ranks[order]).astype(np.int32)
        self._merged = np.append(-1, merged[order])

        # If a merge can create a pair of equal or lower rank, that pair must be merged before the
        # next occurrence. Such ranks are rare; the rest can merge all occurrences in one step.
        min_operand_rank = np.full(
            int(np.max([left, right, merged], initial=0)) + 1, _NO_MERGE
        )
        np.minimum.at(min_operand_rank, np.append(left, right), np.tile(ranks, 2))
        self._one_by_one = np.bincount(ranks, min_operand_rank[merged] <= ranks) > 0

    def count_survivors(self, sequences: Ragged) -> np.ndarray:
        """Return the number of symbols in each sequence after applying all merges.

        In each step, every sequence merges its lowest-ranked pair. Sequences with no mergeable pair
        are dropped from the working arrays, and only pairs adjacent to a merge are looked up again.
        """
        counts = sequences.lengths
        active_rows = np.flatnonzero(counts)
        symbols = sequences.values.astype(np.int64)
        is_last = np.zeros(len(symbols), np.bool_)
        is_last[sequences.offsets[1:][active_rows] - 1] = True
        ranks = self._rank_at(np.arange(len(symbols)), symbols, is_last)

        while len(active_rows):
            lengths = counts[active_rows]
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks < _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            positions = _select_non_overlapping(
                positions, offsets, self._one_by_one[ranks[positions]]
            )

            symbols[positions], is_last[positions] = (
                self._merged[self._find(positions, symbols)],
                is_last[positions + 1],
            )
            counts[active_rows] -= np.diff(np.searchsorted(positions, offsets))
            is_stale = np.zeros(len(symbols), np.bool_)
            is_stale[positions] = is_stale[positions - 1] = True
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_last = is_last[keep_indices]
            stale_indices = np.flatnonzero(is_stale[keep_indices])
            ranks[stale_indices] = self._rank_at(stale_indices, symbols, is_last)
            active_rows = active_rows[has_merge]
        return counts

    def _find(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the table index of the pair starting at each position, or 0 if not found."""
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pairs, side="right") - 1
        return indices * (self._pairs[indices] == pairs)

    def _rank_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        return np.where(
            is_last[positions], _NO_MERGE, self._ranks[self._find(positions, symbols)]
        )


def _select_non_overlapping(
    positions: np.ndarray, offsets: np.ndarray, is_sequential: np.ndarray
) -> np.ndarray:
    """Select the positions to merge in this step, taking every other one in runs like `aaaaa`."""
    is_first = np.diff(np.searchsorted(offsets, positions, side="right"), prepend=0) > 0
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        np.where(is_sequential, is_first, (positions - run_starts) % 2 == 0)
    ]
