"""A table that compacts many small appended parts to keep key lookups cheap.

Compaction is size-tiered. Uncompacted parts are merged into a segment, and an older segment is
included only once newer data has twice its row count. Small appends therefore never rewrite a large
base, and both write amplification and the number of segments grow logarithmically.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from postsieve.operators.unions import union_by_name
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.segments import Segment, Segments

# Compaction is triggered when the uncompacted parts exceed either of these limits.
MAX_LOOSE_PARTS = 8
MAX_LOOSE_ROWS = 500_000
# A segment is recompacted once newer data reaches this multiple of its row count.
GROWTH_FACTOR = 2
# About 100 MB of URLs.
BUCKET_ROWS = 4_000_000


class TableLayout(NamedTuple):
    """A table's compacted `segments`, oldest first, and its newer uncompacted (`loose`) parts."""

    segments: list[Segment]
    loose: dict[int, int]

    @property
    def n_rows(self) -> int:
        return sum(segment.n_rows for segment in self.segments) + sum(
            self.loose.values()
        )

    @property
    def parts(self) -> range:
        """The range of part IDs from first to last, inclusive."""
        ids = [
            id_
            for segment in self.segments
            for id_ in (segment.first_part, segment.last_part)
        ]
        ids += self.loose
        return range(min(ids, default=0), max(ids, default=-1) + 1)


def count_retained_segments(
    segment_sizes: Sequence[int], n_uncompacted_rows: int
) -> int:
    """Return how many of the oldest segments the next compaction leaves unchanged."""
    for index, size in enumerate(segment_sizes):
        if size * GROWTH_FACTOR <= sum(segment_sizes[index + 1 :]) + n_uncompacted_rows:
            return index
    return len(segment_sizes)


class CompactingTable:
    """A table of numbered `parts`, most of which are read from compacted segments in `folder`.

    A segment supersedes its sources only once it is complete, so compaction can be safely
    interrupted at any point. A part must not be rewritten after it has been compacted.
    """

    def __init__(self, parts: BatchTable, folder: str, schema: str, key: Sequence[str]):
        self.parts = parts
        self.schema = schema
        self.key = key
        self._segments = Segments(parts.spark, folder, schema, key)

    def layout(self, before: float = math.inf) -> TableLayout:
        """Return the layout of parts with IDs below `before`, using listings but no Spark job."""
        sizes = self.parts.sizes()
        segments = []
        upper_bound = before
        for segment in self._segments.all():
            if segment.last_part < upper_bound and self._segments.is_complete(segment):
                segments.insert(0, segment)
                upper_bound = segment.first_part
        last_merged = segments[-1].last_part if segments else -math.inf
        return TableLayout(
            segments,
            {part: n for part, n in sizes.items() if last_merged < part < before},
        )

    def sections(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> list[DataFrame]:
        """Read parts with IDs below `before`: one DataFrame per large segment, one for the rest.

        If `near` is small, the large segments are pruned to roughly the rows matching its keys.
        """
        layout = self.layout(before)
        large = [
            s for s in layout.segments if s.n_rows > MAX_LOOSE_ROWS or s.n_buckets > 1
        ]
        rest = self._rows(
            layout._replace(segments=[s for s in layout.segments if s not in large])
        )
        pruned = (
            self._segments.look_up(large, near) if large and near is not None else None
        )
        return (
            [*map(self._segments.read, large), rest]
            if pruned is None
            else [pruned, rest]
        )

    def compact_if_due(self, before: float = math.inf) -> None:
        """Merge uncompacted parts with IDs below `before` if they exceed the part or row limit.

        Cleanup of superseded data is deferred to the next call so that active readers can finish.
        """
        layout = self.layout(before)
        if layout.segments:
            self.retire()
        if (
            len(layout.loose) > MAX_LOOSE_PARTS
            or sum(layout.loose.values()) > MAX_LOOSE_ROWS
        ):
            self.compact(before)

    def compact(self, before: float = math.inf) -> None:
        """Merge any uncompacted parts with IDs below `before` and segments due for recompaction."""
        segments, pending = self.layout(before)
        if not segments and (first_id := min(pending, default=None)) is not None:
            # The first part is usually a bulk import, which later compactions should not rewrite.
            if pending[first_id] > GROWTH_FACTOR * (
                sum(pending.values()) - pending[first_id]
            ):
                self._merge(TableLayout([], {first_id: pending.pop(first_id)}))
        if pending:
            n_retained = count_retained_segments(
                [s.n_rows for s in segments], sum(pending.values())
            )
            self._merge(TableLayout(segments[n_retained:], pending))

    def rewrite(self, n_buckets: int) -> None:
        """Compact the whole table into `n_buckets` buckets. At least one part must exist."""
        self._merge(self.layout(), n_buckets)

    def retire(self) -> list[str]:
        """Delete the superseded parts and segments that this process wrote.

        Return the remaining superseded folders. They are no longer read and are safe to delete.
        """
        active = self.layout().segments
        last_merged = active[-1].last_part if active else -math.inf
        parts = [part for part in self.parts.ids() if part <= last_merged]
        superseded = [
            segment for segment in self._segments.all() if segment not in active
        ]
        skipped = [
            segment for segment in superseded if not self._segments.discard(segment)
        ]
        parts = self.parts.discard(parts)
        return [*map(self.parts.folder, parts), *map(self._segments.folder, skipped)]

    def _merge(self, sources: TableLayout, n_buckets: int | None = None) -> None:
        n_buckets = n_buckets or 1 << (sources.n_rows // BUCKET_ROWS).bit_length()
        self._segments.write(
            self._rows(sources), sources.parts, sources.n_rows, n_buckets
        )

    def _rows(self, sources: TableLayout) -> DataFrame:
        uncompacted = self.parts.read(sources.loose, self.schema).drop(
            self.parts.id_column
        )
        return union_by_name(*map(self._segments.read, sources.segments), uncompacted)
