"""SQL expressions that find and replace text spans in roughly linear time.

Positions are zero-based code point offsets, and a span's end is exclusive.
"""

from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise inlines it in every lambda."""
    return F.transform(F.array(value), func)[0]


def any_of(words: Iterable[str]) -> str:
    """Build a regex alternation of plain words, longest first."""
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of spans.

    Each span has `start`, `end`, `value`, and the context `before` and `after`. Spark SQL does not
    return match positions, so they are computed as a cumulative sum of match and gap lengths.
    The pattern must not match the empty string.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(matches, i - 1), gaps[i])
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            bind(lengths, lambda values: _prefix_scan(add, values)), build_span
        )

    def locate_if_matched(matches: Column) -> Column:
        spans = bind(
            F.split(text, pattern, -1), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlaps by extending the first span of each overlapping run."""

    def merge_overlaps(ordered: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            ordered,
            lambda span, i: (i == 0) | (span["start"] >= F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(F.get(ordered, i + 1)["start"], end) >= end,
        )
        return F.zip_with(
            first_spans, ends, lambda span, end: span.withField("end", end)
        )

    def merge_if_multiple(ordered: Column) -> Column:
        merged = bind(
            _prefix_scan(F.greatest, ordered["end"]),
            lambda max_ends: merge_overlaps(ordered, max_ends),
        )
        return F.when(F.size(ordered) > 1, merged).otherwise(ordered)

    return bind(F.sort_array(spans), merge_if_multiple)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement(span)`. Spans must be sorted and non-overlapping."""

    def rebuild_text(ordered: Column, characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(ordered, i - 1)["end"], F.lit(0))
            return F.concat(substring(previous_end, span["start"]), replacement(span))

        suffix = substring(F.element_at(ordered, -1)["end"], F.size(characters))
        return F.concat(F.array_join(F.transform(ordered, build_segment), ""), suffix)

    def replace_if_nonempty(ordered: Column) -> Column:
        rebuilt = bind(
            F.split(text, ""), lambda characters: rebuild_text(ordered, characters)
        )
        return F.when(F.size(ordered) > 0, rebuilt).otherwise(text)

    return bind(spans, replace_if_nonempty)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(steps, values, scan_step)
