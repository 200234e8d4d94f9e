"""Greedy string tiling with running Karp-Rabin matching.

Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

Words = list[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(item: Words, text: Words, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to `min_match` words.

    Ties are broken by earliest position in the item, then in the text. `None` never matches and is
    also used to mark tiled words.
    """
    item, text, tiles = list(item), list(text), []
    width = max(len(item), min_match)
    while any(word is not None for word in item):
        heap = sorted(_find_maximal_matches(item, text, width))
        while heap:
            neg_length, i, t = heapq.heappop(heap)
            runs = list(_find_unmarked_runs(item, text, i, t, -neg_length))
            if runs == [(neg_length, i, t)]:
                tiles.append(Tile(i, t, -neg_length))
                item[i : i - neg_length] = text[t : t - neg_length] = [
                    None
                ] * -neg_length
                continue
            for run in runs:
                if -run[0] >= width:
                    heapq.heappush(heap, run)
        if width == min_match:
            break
        width = max(width // 2, min_match)
    return tiles


def _find_maximal_matches(
    item: Words, text: Words, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, item_start, text_start)` for maximal matches of at least `width` words."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _rolling_hashes(item, width):
        starts_by_hash[window_hash].append(i)
    for t, window_hash in _rolling_hashes(text, width) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if i and t and item[i - 1] is not None and item[i - 1] == text[t - 1]:
                continue
            length = 0
            max_length = min(len(item) - i, len(text) - t)
            while (
                length < max_length and item[i + length] == text[t + length] is not None
            ):
                length += 1
            if length >= width:
                yield -length, i, t


def _rolling_hashes(words: Words, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of unmarked words."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for i, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + word
            - (run_length > width and words[i - width] * base_power)
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, window_hash


def _find_unmarked_runs(
    item: Words, text: Words, i: int, t: int, length: int
) -> Iterator[tuple[int, int, int]]:
    for marked, run in groupby(
        range(length), lambda k: item[i + k] is None or text[t + k] is None
    ):
        if not marked:
            offsets = list(run)
            yield -len(offsets), i + offsets[0], t + offsets[0]
