"""Re-Pair compression of a sequence of ids, with random access.

Larsson and Moffat, "Off-line dictionary-based compression" (2000), repeatedly replace the most
frequent pair with a new symbol. Here each pass replaces many frequent pairs at once, resolving
overlaps in favour of the more frequent pair, so a pass takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from postsieve.llm.kernels.ragged import lengths_to_offsets

# A rule costs four 16-bit symbols of storage and saves one symbol per use.
MIN_PAIR_COUNT = 5
# Store the start offset of every Nth symbol to bound the cost of seeking to a position.
SAMPLE_STEP = 512

_SLOT_BITS = 18
# Batch size for pair lookups, chosen so that intermediate arrays fit in the CPU cache.
_CACHED_PAIRS = 1 << 15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Terminal `s` is the id `alphabet[s]`; nonterminal `len(alphabet) + r` is the pair `rules[r]`.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start:stop]`, expanding only the symbols that overlap that range."""
        lengths = np.append(
            np.ones(len(self.alphabet), np.int64), self.expansion_lengths
        )
        first = max(np.searchsorted(self.samples, start, side="right") - 1, 0)
        last = np.searchsorted(self.samples, stop)
        symbols = self.sequence[first * SAMPLE_STEP : last * SAMPLE_STEP].astype(
            np.int64
        )
        offsets = lengths_to_offsets(lengths[symbols]) + self.samples[
            first : first + 1
        ].sum(dtype=np.int64)
        low = np.searchsorted(offsets, start, side="right") - 1
        high = np.searchsorted(offsets, stop)
        symbols = symbols[low:high]
        positions = offsets[low:high] - offsets[low]

        expanded = np.empty(offsets[high] - offsets[low], np.int64)
        left_symbols, right_symbols = self.rules.T.astype(np.int64)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[nonterminals] - len(self.alphabet)
            positions = positions[nonterminals]
            left = left_symbols[rule_ids]
            symbols = np.append(left, right_symbols[rule_ids])
            positions = np.append(positions, positions + lengths[left])
        return self.alphabet[expanded[start - offsets[low] : stop - offsets[low]]]


def compress(ids: np.ndarray, passes: int = 8) -> Grammar:
    """Compress ids into a grammar, using 16-bit symbols unless the alphabet nearly exhausts them."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    use_uint16 = len(alphabet) <= 3 << 14
    dtype, max_symbols = (
        (np.uint16, 1 << 16) if use_uint16 else (np.uint32, len(alphabet) + (1 << 18))
    )
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
    rules = np.zeros((0, 2), dtype)
    lengths = np.ones(len(alphabet), np.uint32)

    for passes_left in range(passes, 0, -1):
        max_new_rules = min(
            (max_symbols - len(lengths)) * 2 // (passes_left + 1), (1 << 15) - 1
        )
        sequence, pairs = _replace_pairs(sequence, len(lengths), max_new_rules)
        if not len(pairs):
            break
        rules = np.vstack([rules, pairs])
        lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype=np.uint32))
    samples = lengths_to_offsets(lengths[sequence])[:-1:SAMPLE_STEP].astype(np.uint32)
    return Grammar(
        alphabet.astype(np.uint32), rules, lengths[len(alphabet) :], sequence, samples
    )


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    bits = 8 * sequence.itemsize
    pairs = np.left_shift(sequence[:-1], bits, dtype=f"u{2 * sequence.itemsize}")
    pairs |= sequence[1:]
    frequent_pairs, counts = _find_frequent_pairs(pairs)
    order = np.argsort(
        counts << _SLOT_BITS | _hash_to_slots(frequent_pairs), kind="stable"
    )
    candidates = frequent_pairs[order[max(len(order) - max_new_rules, 0) :]]

    pair_indices = _lookup_pair_indices(candidates, pairs)
    positions = _select_local_maxima(pair_indices)
    candidate_indices = pair_indices[positions].astype(np.int64) - 1
    meets_min_count = (
        np.bincount(candidate_indices, minlength=len(candidates)) >= MIN_PAIR_COUNT
    )
    is_used = meets_min_count.take(candidate_indices)
    positions = positions[is_used]
    candidate_indices = candidate_indices[is_used]

    sequence[positions] = (next_symbol + np.cumsum(meets_min_count) - 1)[
        candidate_indices
    ]
    new_rules = candidates[meets_min_count]
    return np.delete(sequence, positions + 1), np.stack(
        [new_rules >> bits, new_rules], 1
    ).astype(sequence.dtype)


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least `MIN_PAIR_COUNT` times, and their counts.

    Less frequent pairs are never counted.
    """
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    in_run = np.pad(sorted_pairs[lag:] == sorted_pairs[:-lag], 1)
    starts, stops = np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2).T
    return sorted_pairs[starts], stops - starts + lag


def _select_local_maxima(pair_indices: np.ndarray) -> np.ndarray:
    """Return the positions of local maxima, plus those found after masking their neighbours."""
    priority = np.pad(pair_indices * 2, 1)
    # The lowest bit breaks ties within a run of identical symbols.
    priority[1::2] += priority[1::2] > 0
    current = priority[1:-1]
    is_selected = np.zeros(len(priority), np.bool_)
    for _ in range(2):
        is_selected[1:-1] |= (current > priority[:-2]) & (current > priority[2:])
        current *= ~(is_selected[:-2] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)
    return (pairs * multiplier >> (bits - _SLOT_BITS)).astype(np.intp)


def _lookup_pair_indices(candidates: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in `candidates`, or 0 if not found.

    If two candidates hash to the same slot, one is deferred to a later pass.
    """
    table = np.zeros(1 << _SLOT_BITS, np.uint16)
    table[_hash_to_slots(candidates)] = np.arange(1, len(candidates) + 1)
    keys = np.pad(candidates, (1, 0))
    indices = np.empty(len(pairs), np.uint16)
    for start in range(0, len(pairs), _CACHED_PAIRS):
        batch = pairs[start : start + _CACHED_PAIRS]
        entries = table.take(_hash_to_slots(batch), mode="wrap")
        indices[start : start + len(batch)] = entries * (
            keys.take(entries, mode="wrap") == batch
        )
    return indices
