"""Sentence segmentation and sentence spans for a block of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from postsieve.llm.kernels.pieces import (
    is_space,
    build_char_mask,
    build_ascii_mask,
    build_word_start_mask,
    split_words,
    find_multibyte_chars,
    window_starts,
)
from postsieve.llm.kernels.ragged import Ragged, concat_ranges

# Chinese, Japanese, Devanagari and Arabic sentence terminators, which need no trailing whitespace.
_MULTIBYTE_TERMINATORS = [ord(char) for char in "。！？।؟"]


@dataclass(frozen=True)
class Sentences:
    """A block of texts segmented into sentences.

    A sentence ends at a newline, or at one of `terminators` followed by an optional closing quote
    or bracket and then whitespace. Sentences longer than `max_words` words are split further.
    `letters` holds each sentence with whitespace removed. `starts` holds, for each text, the byte
    offsets of its sentences within the block.
    """

    texts: Ragged
    letters: Ragged
    starts: Ragged

    @classmethod
    def of(cls, texts: Ragged, terminators: str, max_words: int | None) -> Self:
        data = texts.values
        space_mask = build_char_mask(data, is_space)
        stops = np.flatnonzero(build_ascii_mask(data, terminators.__contains__)) + 1
        text_ends = texts.offsets[texts.row_at(stops - 1) + 1]
        stops += np.isin(data.take(stops, mode="clip"), list(b"\"')]"))
        stops = stops[(stops < text_ends) & space_mask.take(stops, mode="clip")]
        multibyte_starts, widths, code_points = find_multibyte_chars(data)
        multibyte_stops = (multibyte_starts + widths)[
            np.isin(code_points, _MULTIBYTE_TERMINATORS)
        ]
        breaks = np.concatenate(
            [texts.offsets, stops, multibyte_stops, np.flatnonzero(data == 10)]
        )
        if max_words:
            sentences = Ragged(data, np.sort(breaks))
            breaks = np.append(
                breaks, _find_long_sentence_breaks(sentences, space_mask, max_words)
            )

        space_indices = np.flatnonzero(space_mask)
        compact_breaks = breaks - np.searchsorted(space_indices, breaks)
        bounds = np.sort(compact_breaks)
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        starts = bounds + np.searchsorted(
            space_indices - np.arange(len(space_indices)), bounds, side="right"
        )
        text_offsets = np.searchsorted(bounds, compact_breaks[: len(texts.offsets)])
        return cls(
            texts, Ragged(data[~space_mask], bounds), Ragged(starts[:-1], text_offsets)
        )

    def spans(
        self, min_sentences: int, min_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted `(start, stop)` sentence indices of the sliding spans in each text.

        These are the shortest spans that start or end at each sentence and meet both minimums. Any
        longer span is a union of them, so every sentence in a long enough duplicate passage is
        covered by a duplicate span.
        """
        bounds = self.letters.offsets
        text_ids = self.starts.row_numbers
        indices = np.arange(len(text_ids))
        stops = np.maximum(
            indices + min_sentences, np.searchsorted(bounds, bounds[:-1] + min_bytes)
        )
        max_starts = np.searchsorted(bounds, bounds[1:] - min_bytes, side="right") - 1
        starts = np.minimum(indices + 1 - min_sentences, max_starts)
        forward = (indices << 32 | stops)[stops <= self.starts.offsets[text_ids + 1]]
        backward = (starts << 32 | indices + 1)[starts >= self.starts.offsets[text_ids]]
        packed_spans = np.sort(np.append(forward, backward))
        packed_spans = packed_spans[np.diff(packed_spans, prepend=-1) > 0]
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the 128-bit hash of each sentence span as a row of two int64 values."""
        bounds = self.letters.offsets
        data = self.letters.values.tobytes()
        spans = map(
            data.__getitem__,
            map(slice, bounds[starts].tolist(), bounds[stops].tolist()),
        )
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, spans)), np.int64
        ).reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> Ragged:
        """Return the texts without the sentences in `drop_mask` and their trailing whitespace."""
        starts = self.starts.values
        text_ids = self.starts.row_numbers
        next_starts = np.append(starts, len(self.texts.values))[1:]
        sizes = (
            np.minimum(next_starts, self.texts.offsets[text_ids + 1]) - starts
        ) * drop_mask
        retained = np.delete(self.texts.values, concat_ranges(starts, sizes))
        return Ragged.from_lengths(
            retained, self.texts.lengths - self.starts.with_values(sizes).sums()
        )


def _find_long_sentence_breaks(
    sentences: Ragged, space_mask: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the split offsets that limit every sentence to `max_words` words.

    In each window of `max_words` words, the word with the minimum hash starts a new sentence
    (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Duplicate passages are therefore split
    identically regardless of position, except within `max_words` words of their ends.
    """
    starts = np.flatnonzero(build_word_start_mask(sentences, space_mask))
    words = Ragged(starts, np.searchsorted(starts, sentences.offsets))
    long_sentence_ids = np.flatnonzero(words.lengths > max_words)
    is_separator = sentences.with_values(space_mask).take(long_sentence_ids).values
    hashes = split_words(sentences.take(long_sentence_ids), is_separator).hashes()

    offsets = argmin = window_starts(hashes, max_words + 1).values + 1
    for step in range(1, max_words):
        argmin = np.where(
            hashes.values[offsets + step] < hashes.values[argmin],
            offsets + step,
            argmin,
        )
    return words.take(long_sentence_ids).values[argmin]
