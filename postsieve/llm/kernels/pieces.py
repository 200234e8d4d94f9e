"""Split a block of texts into dictionary-encoded pieces.

This lets expensive operations run once per distinct piece.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postsieve.llm.kernels.ragged import Ragged, concat_ranges

# ASCII punctuation, excluding the apostrophe (which pre-tokenizers special-case) and the brackets
# that delimit special tokens.
PLAIN_PUNCTUATION = "".join(char for char in punctuation if char not in "'<>[]")
# Lowercase Latin, Greek and Cyrillic letters.
PLAIN_LETTERS = frozenset(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def is_ascii_space(character: str) -> bool:
    return character in " \t\n\v\f\r"


def is_space(character: str) -> bool:
    """Check for Unicode White_Space, which unlike `str.isspace` excludes U+001C to U+001F."""
    return character.isspace() and character not in "\x1c\x1d\x1e\x1f"


def is_not_word(character: str) -> bool:
    return unicodedata.category(character)[0] not in "LMN"


def find_multibyte_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte width and code point of each non-ASCII UTF-8 character."""
    starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[starts].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0).astype(np.int32) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for step in range(1, widths.max(initial=1)):
        continuation_bits = data.take(starts + step, mode="clip") & 0x3F
        code_points = np.where(
            step < widths, code_points << 6 | continuation_bits, code_points
        )
    return starts, widths, code_points


def build_ascii_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a byte mask of the ASCII characters that satisfy `predicate`."""
    table = bytes(byte < 0x80 and predicate(chr(byte)) for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), np.bool_)


def build_char_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a mask covering every byte of the UTF-8 characters that satisfy `predicate`."""
    mask = build_ascii_mask(data, predicate)
    starts, widths, code_points = find_multibyte_chars(data)
    is_match = np.isin(
        code_points, [cp for cp in np.unique(code_points) if predicate(chr(cp))]
    )
    mask[concat_ranges(starts[is_match], widths[is_match])] = True
    return mask


@dataclass(frozen=True)
class Pieces:
    """A dictionary-encoded block: its distinct pieces, and each text as indices into them."""

    distinct: pa.Array
    codes: Ragged

    def hashes(self) -> Ragged:
        """Return the 64-bit hashes of each text's pieces. Hashes are stable across blocks."""
        piece_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, piece_bytes), np.uint64, len(piece_bytes)
        )
        return self.codes.with_values(hashed[self.codes.values])


def _dictionary_encode(pieces: Ragged, text_offsets: np.ndarray) -> Pieces:
    encoded = pieces.to_binary().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return Pieces(distinct, Ragged(encoded.indices.to_numpy(), text_offsets))


def _text_starts(texts: Ragged) -> np.ndarray:
    return texts.offsets[:-1][texts.lengths > 0]


def build_word_start_mask(texts: Ragged, is_separator: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte in each run of non-separator bytes."""
    is_start = np.roll(is_separator, 1)
    is_start[_text_starts(texts)] = True
    return is_start & ~is_separator


def split_words(texts: Ragged, is_separator: np.ndarray) -> Pieces:
    """Split texts into runs of non-separator bytes."""
    in_word = ~is_separator
    is_start = build_word_start_mask(texts, is_separator)
    word_bytes = texts.values[in_word]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return _dictionary_encode(
        words, np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    )


def split_normalized_words(texts: Ragged) -> Pieces:
    """Split texts into lowercased alphanumeric words."""
    words = split_words(texts, build_char_mask(texts.values, is_not_word))
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    codes = lowercased.indices.to_numpy()[words.codes.values]
    return Pieces(lowercased.dictionary, words.codes.with_values(codes))


def split_chunks(
    texts: Ragged, is_whitespace: Callable[[str], bool] = is_space
) -> Pieces:
    """Split texts at the start of each whitespace run, preserving all bytes.

    Common pre-tokenizers never merge across these boundaries, so chunks can be tokenized
    independently.
    """
    space_mask = build_char_mask(texts.values, is_whitespace)
    is_start = space_mask & ~np.roll(space_mask, 1)
    is_start[_text_starts(texts)] = True
    starts = np.flatnonzero(is_start)
    chunks = Ragged(texts.values, np.append(starts, len(texts.values)))
    return _dictionary_encode(chunks, np.searchsorted(starts, texts.offsets))


def split_pre_tokens(texts: Ragged) -> Pieces:
    """Split on ASCII whitespace, then split plain words into lowercase letter and punctuation runs.

    A word is plain if it contains only A-Z, `PLAIN_LETTERS` and `PLAIN_PUNCTUATION`. Other words
    are left intact.
    """
    data = texts.values
    space_mask = build_ascii_mask(data, is_ascii_space)
    is_upper = build_ascii_mask(data, str.isupper)
    is_letter = is_upper | build_char_mask(data, PLAIN_LETTERS.__contains__)
    non_plain_positions = np.flatnonzero(
        ~(
            space_mask
            | is_letter
            | build_ascii_mask(data, PLAIN_PUNCTUATION.__contains__)
        )
    )
    is_start = build_word_start_mask(texts, space_mask)
    is_plain = ~space_mask
    words = Ragged(data, np.append(np.flatnonzero(is_start), len(data)))
    non_plain_words = np.flatnonzero(np.bincount(words.row_at(non_plain_positions)))
    is_plain[
        concat_ranges(words.offsets[non_plain_words], words.lengths[non_plain_words])
    ] = False

    is_start |= is_plain & (is_letter != np.roll(is_letter, 1))
    lowercased = (data | (is_plain & is_upper).view(np.uint8) * 0x20)[~space_mask]
    pieces = Ragged(
        lowercased, np.append(np.flatnonzero(is_start[~space_mask]), len(lowercased))
    )
    return _dictionary_encode(
        pieces, np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    )


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Return the start indices in `rows.values` of each row's sliding windows of size `width`."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged.from_lengths(concat_ranges(rows.offsets[:-1], counts), counts)


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Return the Karp-Rabin hash of every sliding window of `width` piece hashes in each text."""
    n_windows = max(len(hashes.values) - width + 1, 0)
    rolling_hashes = np.zeros(n_windows, np.uint64)
    for step in range(width):
        rolling_hashes += hashes.values[step : step + n_windows]
        rolling_hashes *= _HASH_BASE
    starts = window_starts(hashes, width)
    return starts.with_values(rolling_hashes[starts.values])


class PieceCache:
    """Memory-bounded LFU cache for the per-piece results of an expensive function."""

    def __init__(
        self, compute: Callable[[list[str]], Ragged], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_string())
        self._results = Ragged.from_lists([])
        self._uses = np.zeros(0, np.int32)

    def apply(self, pieces: Pieces) -> Ragged:
        """Return each text's per-piece results concatenated in order, computing cache misses."""
        if self._size() > self._max_bytes:
            self._forget_least_used()
        piece_indices = (
            pc.index_in(self._known, pieces.distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        slots = np.full(len(pieces.distinct), -1)
        slots[piece_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._known) + np.arange(len(misses))
        if len(misses):
            new_pieces = pieces.distinct.take(misses)
            computed = self._compute(new_pieces.to_numpy(zero_copy_only=False).tolist())
            self._results = self._results.followed_by(computed)
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1
        return self._results.take(slots).spell(pieces.codes)

    def _size(self) -> int:
        arrays = (self._known, self._results.values, self._results.offsets, self._uses)
        return sum(array.nbytes for array in arrays)

    def _forget_least_used(self) -> None:
        while len(self._known) and self._size() > self._max_bytes * 2 // 3:
            retained = np.argsort(self._uses, kind="stable")[
                (len(self._uses) + 1) // 2 :
            ]
            self._known, self._results = self._known.take(retained), self._results.take(
                retained
            )
            self._uses = (self._uses[retained] + 1) // 2
