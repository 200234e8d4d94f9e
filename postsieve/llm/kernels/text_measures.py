"""Word, line, script and token statistics for each text in a block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.pieces import (
    Pieces,
    build_ascii_mask,
    split_words,
    find_multibyte_chars,
    window_starts,
)
from postsieve.llm.kernels.ragged import Ragged, concat_ranges

# Unicode ranges as (first code point, script); `None` covers marks, punctuation and symbols.
_SCRIPT_RANGES = (
    (0x0080, None),
    (0x00C0, "latin"),
    (0x02B0, None),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "other"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, None),
    (0x3040, "cjk"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, None),
    (0x20000, "cjk"),
    (0x40000, None),
)
SCRIPTS = ("none", *dict.fromkeys(script for _, script in _SCRIPT_RANGES if script))


def detect_dominant_scripts(texts: Ragged) -> pa.Array:
    """Return the script with the most letters in each text, or `none` if it has no letters.

    Ties are broken by the order of `SCRIPTS`.
    """
    starts, _, code_points = find_multibyte_chars(texts.values)
    range_starts = [start for start, _ in _SCRIPT_RANGES]
    range_script_ids = np.array(
        [SCRIPTS.index(script or "none") for _, script in _SCRIPT_RANGES]
    )
    script_ids = range_script_ids[
        np.searchsorted(range_starts, code_points, side="right") - 1
    ]
    flat_indices = texts.row_at(starts) * len(SCRIPTS) + script_ids
    counts = np.bincount(flat_indices, minlength=len(texts) * len(SCRIPTS)).reshape(
        len(texts), -1
    )
    counts[:, 0] = 0
    n_ascii_letters = texts.lengths - texts.count(
        ~build_ascii_mask(texts.values, str.isalpha)
    )
    counts[:, SCRIPTS.index("latin")] += n_ascii_letters
    return pa.array(SCRIPTS).take(counts.argmax(axis=1))


def count_word_chars(words: Pieces) -> np.ndarray:
    """Count the code points in each text's words."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    return words.codes.with_values(lengths[words.codes.values]).sums()


def count_duplicate_lines(texts: Ragged) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = split_words(texts, texts.values == ord("\n"))
    has_word = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    is_duplicate = has_word.to_numpy(zero_copy_only=False)[lines.codes.values]
    keys = lines.codes.row_numbers * len(lines.distinct) + lines.codes.values
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return lines.codes.count(is_duplicate)


def count_repeated_ngram_words(words: Pieces, ngram_size: int) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, without hashing."""
    codes = words.codes
    vocab_size = len(words.distinct)
    starts = window_starts(codes, ngram_size)
    keys = starts.row_numbers
    for step in range(ngram_size):
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + codes.values[starts.values + step]
    sorted_keys = np.sort(keys)
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeat_starts = starts.values[
        pc.is_in(keys, repeated_keys).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(codes.values), np.bool_)
    is_covered[
        concat_ranges(repeat_starts, np.full(len(repeat_starts), ngram_size))
    ] = True
    return codes.count(is_covered)


def token_entropy(tokens: Ragged, window_size: int) -> np.ndarray:
    """Compute each text's normalized token entropy, from 0 to 1.

    Entropy is averaged over evenly sized windows of about `window_size` tokens that cover the text,
    so the same thresholds apply to long and short texts. Texts with fewer than two tokens score 0.
    """
    n_windows = np.maximum(np.rint(tokens.lengths / window_size).astype(np.int64), 1)
    text_ids = np.repeat(np.arange(len(tokens)), n_windows)
    window_indices = concat_ranges(np.zeros_like(n_windows), n_windows)
    sizes = (tokens.lengths[text_ids] + window_indices) // n_windows[text_ids]

    bits = int(tokens.values.max(initial=0)).bit_length()
    dtype = np.uint32 if len(sizes) << bits < 1 << 32 else np.int64
    keys = np.repeat(
        np.arange(len(sizes), dtype=dtype) << bits, sizes
    ) | tokens.values.astype(dtype)
    distinct, counts = np.unique(keys, return_counts=True)
    distinct = distinct[counts > 1]
    counts = counts[counts > 1]
    redundancy = np.bincount(
        distinct >> bits, counts * np.log(counts), minlength=len(sizes)
    )
    normalizer = np.maximum(sizes, 2) * np.log(np.maximum(sizes, 2))
    return (
        np.bincount(text_ids, np.where(sizes > 1, 1 - redundancy / normalizer, 0))
        / n_windows
    )
