"""Blocking keys guaranteed to collide for 64-bit fingerprints within a small Hamming distance.

The binary Golay code is perfect: every 23-bit word is within three bits of exactly one of its 4,096
codewords. A word and its one-bit neighbours decode to at most six codewords, whose indices serve
as the word's fuzzy hashes (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a
fault-tolerant indexing", 2000).

A fingerprint is split into three segments, so with up to five bit errors, one segment has at most
one and can be fuzzy-hashed. Twelve-bit keys would produce oversized buckets, so each key also
includes exact bits from the other segments: all of an error-free segment, or the error-free half of
a segment with one error. For three errors, this gives ten tables with keys of about 33 bits.
"""

from functools import cache
from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0xC75
_CHECK_BITS, _WORD_BITS = 11, 23
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 2 * len(_SEGMENTS) - 1


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12 data bits of the codeword nearest to each 23-bit word."""
    return (words ^ _build_syndrome_table()[_compute_syndromes(words)]) >> _CHECK_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays `(fingerprints, keys)`, with several keys per unsigned fingerprint."""
    nearby_indices = [
        _find_nearby_indices(fingerprints, *segment) for segment in _SEGMENTS
    ]
    key_fingerprints, keys = [], []
    for table_id, (segment, exact_mask) in enumerate(key_tables(max_distance)):
        rows, indices = nearby_indices[segment]
        key_fingerprints.append(fingerprints[rows])
        keys.append(
            key_fingerprints[-1] & exact_mask
            | (indices | table_id << 12) << _SEGMENTS[segment][0]
        )
    return np.concatenate(key_fingerprints), np.concatenate(keys)


@cache
def key_tables(max_distance: int) -> list[tuple[int, int]]:
    """Return (fuzzy segment, exact-bit mask) pairs covering every distribution of bit errors."""
    tables = set()
    for errors in product(range(max_distance + 1), repeat=len(_SEGMENTS)):
        if sum(errors) == max_distance:
            fuzzy_segment = errors.index(1 if 1 in errors else 0)
            exact_masks = [
                _build_segment_masks(*_SEGMENTS[s], n)
                for s, n in enumerate(errors)
                if s != fuzzy_segment
            ]
            tables |= {(fuzzy_segment, sum(masks)) for masks in product(*exact_masks)}
    return sorted(tables)


def _build_segment_masks(shift: int, width: int, n_errors: int) -> list[int]:
    """Return bit masks for a segment such that at least one avoids all of its errors."""
    full_mask = (1 << width) - 1 << shift
    low_mask = (1 << width // 2) - 1 << shift
    return {0: [full_mask], 1: [low_mask, full_mask ^ low_mask]}.get(n_errors, [0])


def _find_nearby_indices(
    fingerprints: np.ndarray, shift: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return row and codeword indices for each segment value and its one-bit neighbours.

    Two neighbours always share the larger of their indices, so those below a word's own are omitted.
    """
    words = (fingerprints >> shift & (1 << width) - 1).astype(np.uint32)
    flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.uint32)
    indices = codeword_indices(words[:, None] ^ flip_masks).astype(np.int32)
    indices = np.sort(np.maximum(indices, indices[:, :1]), axis=1)
    rows, columns = np.nonzero(np.diff(indices, axis=1, prepend=-1))
    return rows, indices[rows, columns].astype(np.uint64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit) * (_GENERATOR << bit - _CHECK_BITS)
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(c) for n in range(4) for c in combinations(bits, n)], np.uint32
    )
    return errors[np.argsort(_compute_syndromes(errors))]
