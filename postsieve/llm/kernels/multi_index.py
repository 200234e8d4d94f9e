"""An inverted multi-index with exact top-k inner product search within score windows.

Babenko and Lempitsky, "The inverted multi-index" (2012), split the space into two subspaces, each
with its own codebook. A pair of codewords defines a cell, and their multi-sequence algorithm orders
cells by a sum over both subspaces. Here that sum is an upper bound: a subvector within radius `r`
of codeword `c` scores at most `q . c + |q| r` against query subvector `q`. A search therefore stops
only when no remaining cell can change its result.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, Self

import numpy as np

# Greater than any score, provided that each vector's squared norm is below 2 ** 62.
NO_LIMIT = np.iinfo(np.int64).max

# Bounds are widened by this fraction of their terms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
# Cells scanned per query in the first round, and the growth factor for each later round.
_STEP = 4
_ROW_BATCH_SIZE = 2048
_CANDIDATE_BATCH_SIZE = 1 << 18


class Rows(NamedTuple):
    """Labelled integer vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Rows":
        return Rows(*(column[indices] for column in self))


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace, where `codewords[subspace, code]` is a centroid."""

    codewords: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, n_iterations: int = 8) -> Self:
        """Run Lloyd's k-means per subspace on a non-empty sample of even-dimensional vectors."""
        subvectors = _split_subvectors(sample)
        codebooks = cls(subvectors[:, np.arange(size) % len(sample)].copy())
        for _ in range(n_iterations):
            is_member = (
                codebooks.encode(sample)[0][:, None, :] == np.arange(size)[:, None]
            )
            counts = is_member.sum(axis=2, keepdims=True)
            means = is_member.astype(np.float64) @ subvectors / np.maximum(counts, 1)
            codebooks = cls(np.where(counts > 0, means, codebooks.codewords))
        return codebooks

    @property
    def size(self) -> int:
        return self.codewords.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and distance for each subspace and vector."""
        subvectors = _split_subvectors(vectors)
        squared_norms = (self.codewords**2).sum(axis=2)[:, None, :]
        codes = (squared_norms - 2 * subvectors @ self.codewords.mT).argmin(axis=2)
        nearest = np.take_along_axis(self.codewords, codes[:, :, None], axis=1)
        return codes, np.linalg.norm(subvectors - nearest, axis=2)

    def bounds(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return score upper bounds within `radii` for each query, subspace and codeword."""
        subvectors = _split_subvectors(queries)
        padded_radii = radii + _TOLERANCE * (
            radii + np.linalg.norm(self.codewords, axis=2)
        )
        margins = (
            np.linalg.norm(subvectors, axis=2, keepdims=True) * padded_radii[:, None, :]
        )
        return (subvectors @ self.codewords.mT + margins).swapaxes(0, 1)


class CellIndex:
    """A subset of indexed rows grouped by cell, with codeword radii computed over that subset."""

    def __init__(
        self, codebooks: Codebooks, rows: Rows, codes: np.ndarray, distances: np.ndarray
    ):
        cells = codes[0] * codebooks.size + codes[1]
        order = np.argsort(cells)
        self.books = codebooks
        self.rows = rows.take(order)
        self.offsets = np.searchsorted(cells[order], np.arange(codebooks.size**2 + 1))
        self.radii = np.zeros((2, codebooks.size))
        for subspace in range(2):
            np.maximum.at(self.radii[subspace], codes[subspace], distances[subspace])

    def rows_in(self, cell: int) -> Iterator[Rows]:
        """Yield a cell's rows in batches of at most `_ROW_BATCH_SIZE`."""
        stop = self.offsets[cell + 1]
        for start in range(self.offsets[cell], stop, _ROW_BATCH_SIZE):
            yield self.rows.take(slice(start, min(start + _ROW_BATCH_SIZE, stop)))


def select_retrievable_rows(
    rows: Rows, distances: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of rows that could appear in a top-`depth` search result.

    Rows with the same label and vector always tie, and ties are broken by the smallest id. Only the
    first `depth` duplicates are retrievable, plus one more if the query is itself among them.
    Sorting by codeword `distances` groups equal vectors together before they are compared.
    """
    order = np.lexsort((rows.ids, rows.labels, *distances))
    keys = np.vstack([distances.view(np.int64), rows.labels])[:, order]
    key_matches = np.flatnonzero((keys[:, 1:] == keys[:, :-1]).all(axis=0))
    duplicates = (
        key_matches[
            (
                rows.vectors[order[key_matches]] == rows.vectors[order[key_matches + 1]]
            ).all(axis=1)
        ]
        + 1
    )
    run_starts = np.arange(len(order))
    run_starts[duplicates] = 0
    return order[np.arange(len(order)) - np.maximum.accumulate(run_starts) <= depth]


def multi_sequence(bounds: np.ndarray) -> Iterator[tuple[float, int]]:
    """Yield `(bound, cell)` for every cell by descending bound, given the per-subspace bounds.

    The heap holds only the frontier of the grid of sorted codewords, so a search that stops early
    never evaluates the remaining cells.
    """
    order = np.argsort(-bounds, axis=1)
    size = bounds.shape[1]
    row_costs, column_costs = (-np.take_along_axis(bounds, order, axis=1)).tolist()
    rows, columns = (order * [[size], [1]]).tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        negated_bound, i, j = heapq.heappop(frontier)
        yield -negated_bound, rows[i] + columns[j]
        if j + 1 < size:
            heapq.heappush(frontier, (row_costs[i] + column_costs[j + 1], i, j + 1))
        if j == 0 and i + 1 < size:
            heapq.heappush(frontier, (row_costs[i + 1] + column_costs[0], i + 1, 0))


class WindowSearch:
    """Track the top `depth` rows per query and score window, breaking ties by the smallest id.

    `lows` and `highs` are inclusive bounds with one row per query and one column per window.
    Matches must have the query's label if `same_label` is true, and a different label otherwise.
    A query never matches itself.
    """

    def __init__(
        self,
        queries: Rows,
        lows: np.ndarray,
        highs: np.ndarray,
        depth: int,
        same_label: bool,
    ):
        self.queries = queries
        self.same_label = same_label
        self.lows = np.where(lows <= highs, lows, NO_LIMIT)
        self.highs = highs
        self.scores = np.full((lows.size, depth), -NO_LIMIT)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0

    def scan(self, index: CellIndex) -> None:
        """Search the rows in `index`, pruning cells that cannot improve the current results."""
        bounds = index.books.bounds(self.queries.vectors, index.radii)
        cell_iters, n_cells = dict(enumerate(map(multi_sequence, bounds))), _STEP
        while cell_iters:
            min_scores, queries_by_cell = self._floors().min(
                axis=1
            ).tolist(), defaultdict(list)
            for query, cell_iter in list(cell_iters.items()):
                next_cells = [
                    cell
                    for bound, cell in islice(cell_iter, n_cells)
                    if bound >= min_scores[query]
                ]
                for cell in next_cells:
                    queries_by_cell[cell].append(query)
                if len(next_cells) < n_cells:
                    del cell_iters[query]
            self._visit(index, queries_by_cell)
            n_cells *= _STEP

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, window indices, row ids and scores of the current results."""
        is_filled = self.scores > -NO_LIMIT
        queries, windows = np.divmod(np.nonzero(is_filled)[0], self.lows.shape[1])
        return (
            self.queries.ids[queries],
            windows,
            self.ids[is_filled],
            self.scores[is_filled],
        )

    def _floors(self) -> np.ndarray:
        """Return the minimum score that can still enter each window's top-k results."""
        return np.maximum(self.lows, self.scores[:, -1].reshape(self.lows.shape))

    def _visit(self, index: CellIndex, queries_by_cell: dict[int, list[int]]) -> None:
        """Score each cell against all queries that probe it, with one matrix product per batch."""
        min_scores = self._floors().min(axis=1)
        max_scores = self.highs.max(axis=1)
        buffer, n_buffered = [], 0
        for cell, query_indices in queries_by_cell.items():
            queries = np.array(query_indices)
            for rows in index.rows_in(cell):
                scores = self.queries.vectors[queries] @ rows.vectors.T
                self.n_scored += scores.size
                in_range = (scores >= min_scores[queries, None]) & (
                    scores <= max_scores[queries, None]
                )
                query_idx, row_idx = np.nonzero(in_range)
                candidates = [
                    queries[query_idx],
                    rows.ids[row_idx],
                    rows.labels[row_idx],
                    scores[query_idx, row_idx].astype(np.int64),
                ]
                buffer.append(np.stack(candidates))
                n_buffered += len(query_idx)
                if n_buffered > _CANDIDATE_BATCH_SIZE:
                    self._admit(*np.hstack(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            self._admit(*np.hstack(buffer))

    def _admit(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        eligible = (labels == self.queries.labels[queries]) == self.same_label
        eligible &= ids != self.queries.ids[queries]
        in_range = (self._floors()[queries].T <= scores) & (
            scores <= self.highs[queries].T
        )
        windows, candidate_indices = np.nonzero(in_range & eligible)
        slots = queries[candidate_indices] * self.lows.shape[1] + windows
        updated_slots = np.flatnonzero(np.bincount(slots))
        depth = self.scores.shape[1]

        slots = np.append(slots, np.repeat(updated_slots, depth))
        scores = np.append(scores[candidate_indices], self.scores[updated_slots])
        ids = np.append(ids[candidate_indices], self.ids[updated_slots])
        order = np.lexsort((ids, -scores, slots))
        top_k = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + np.arange(depth)
        ]
        self.scores[updated_slots], self.ids[updated_slots] = scores[top_k], ids[top_k]


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    return np.stack(np.hsplit(vectors.astype(np.float64), 2))
