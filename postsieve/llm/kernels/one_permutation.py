"""Word shingle sets, one-permutation MinHash signatures and exact intersection sizes.

Signatures follow Li, Owen and Zhang, "One permutation hashing" (2012): split the range of a single
hash function into bins and keep the minimum of each. Densification follows Shrivastava, "Optimal
densification for fast and accurate minwise hashing" (2017): each empty bin copies the first
non-empty bin in its own random probe sequence.
"""

from itertools import count

import numpy as np

from postsieve.llm.kernels.pieces import (
    is_ascii_space,
    build_ascii_mask,
    split_words,
    window_hashes,
)
from postsieve.llm.kernels.ragged import Ragged

# Number of shingles per batch when computing intersection sizes.
_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    lowercased = texts.with_values(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    )
    words = split_words(
        lowercased, build_ascii_mask(lowercased.values, is_ascii_space)
    ).hashes()
    padding = np.maximum(shingle_size - words.lengths, 0) * (words.lengths > 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles = window_hashes(
        Ragged.from_lengths(padded, words.lengths + padding), shingle_size
    )
    shingles = shingles.with_values(_splitmix64_finalize(shingles.values))
    for row in shingles.rows():
        row.sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return Ragged.from_lengths(shingles.values[is_first], shingles.count(is_first))


def compute_signatures(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` hashes for each set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    """
    bins = ((sets.values >> 32) * n_bins >> 32).astype(np.int64)
    slots = sets.row_numbers * n_bins + bins
    bin_starts = np.flatnonzero(np.diff(slots, prepend=-1))
    min_hashes, is_filled = (
        np.zeros(len(sets) * n_bins, dtype) for dtype in (np.uint64, np.bool_)
    )
    min_hashes[slots[bin_starts]], is_filled[slots[bin_starts]] = (
        sets.values[bin_starts],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & np.repeat(sets.lengths > 0, n_bins))
    empty_bins = empty_slots % n_bins
    for attempt in count(1):
        if not len(empty_slots):
            return min_hashes.reshape(-1, n_bins)
        probes = (
            _splitmix64_finalize(np.arange(n_bins, dtype=np.uint64) + attempt * n_bins)
            % n_bins
        )
        source_slots = empty_slots - empty_bins + probes.astype(np.int64)[empty_bins]
        found = is_filled[source_slots]
        min_hashes[empty_slots[found]] = min_hashes[source_slots[found]]
        empty_slots = empty_slots[~found]
        empty_bins = empty_bins[~found]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Signatures that match in a whole band share its key."""
    keys = _splitmix64_finalize(np.arange(n_bands, dtype=np.uint64))
    for start in range(0, signatures.shape[1], n_bands):
        keys = _splitmix64_finalize(keys + signatures[:, start : start + n_bands])
    return keys


def compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by matrix multiplication."""
    shared = np.intersect1d(
        _sorted_unique(left.values), _sorted_unique(right.values), assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        columns = shared[start : start + _COLUMN_BATCH_SIZE]
        sizes += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def build_spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Reduce a bipartite adjacency matrix to at most one edge per node, preserving connectivity."""
    rows = np.flatnonzero(adjacency.any(axis=1))
    components = np.arange(len(right))
    for row in rows:
        is_adjacent = np.zeros(len(right), np.bool_)
        is_adjacent[components[adjacency[row]]] = True
        components[is_adjacent[components]] = is_adjacent.argmax()
    edges = np.hstack(
        [
            [left[rows], right[adjacency[rows].argmax(axis=1)]],
            [right, right[components]],
        ]
    )
    return edges[:, edges[0] != edges[1]]


def build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link each node of a (2, n) edge array to the smallest node in its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _build_incidence_matrix(sets: Ragged, columns: np.ndarray) -> np.ndarray:
    column_indices = np.searchsorted(columns, sets.values)
    is_present = columns.take(column_indices, mode="clip") == sets.values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[sets.row_numbers[is_present], column_indices[is_present]] = 1
    return matrix


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
