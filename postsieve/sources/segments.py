"""Compacted table parts, laid out for both bucketed joins and point lookups.

A large batch uses a bucketed join, so the segment is not shuffled. A small batch needs only a few
of the segment's rows. Files are sorted by `_slot`, which is derived from a key's bucket and a
second hash. A filter on slots then prunes the other buckets' files, and Parquet's page index
skips all but about one small page per key.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import filesystem
from postsieve.frames import create_empty_df
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize
from postsieve.session import configured

SLOTS_PER_BUCKET = 1 << 16
# Keeps a Parquet page close to Hadoop's minimum read size.
PAGE_ROWS = 1024
# Maximum batch size for point lookups, which collect the key hashes to the driver.
MAX_LOOKUP_ROWS = 4096
# An IN list is pushed down to Parquet as nested ORs, so limit the number of values per scan.
SLOTS_PER_SCAN = 512

_SEGMENT_NAME_PATTERN = re.compile(r"ledger_(\d+)_(\d+)_(\d+)_(\d+)_(\d+)_(\w+)")
_COMPLETE = "_COMPLETE"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": str(PAGE_ROWS),
}


class Segment(NamedTuple):
    """A compacted range of consecutive parts. `name` is both its folder and catalog table name."""

    edition: int
    first_part: int
    last_part: int
    n_rows: int
    n_buckets: int
    token: str

    @property
    def name(self) -> str:
        return "_".join(map(str, ("ledger", *self)))


@dataclass(frozen=True)
class Segments:
    """Manages the segments under `path`, which share a `schema` and a lookup `key`."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def all(self) -> list[Segment]:
        """List all segments in storage, newest first, including superseded and incomplete ones."""
        matches = filter(
            None,
            map(
                _SEGMENT_NAME_PATTERN.fullmatch,
                filesystem.child_names(self.spark, self.path),
            ),
        )
        segments = (
            Segment(*map(int, match.groups()[:-1]), match.groups()[-1])
            for match in matches
        )
        return sorted(segments, reverse=True)

    def folder(self, segment: Segment) -> str:
        """Return the path of a segment's folder."""
        return f"{self.path}/{segment.name}"

    def is_complete(self, segment: Segment) -> bool:
        """Return whether a segment was fully written and passed row count validation."""
        return filesystem.exists(self.spark, f"{self.folder(segment)}/{_COMPLETE}")

    def write(self, rows: DataFrame, parts: range, n_rows: int, n_buckets: int) -> None:
        """Write the `n_rows` rows of the given parts as a new segment, with one file per bucket."""
        version = max((segment.edition for segment in self.all()), default=0) + 1
        segment = Segment(
            version, parts[0], parts[-1], n_rows, n_buckets, uuid.uuid4().hex
        )
        bucket, offset = self._hashes()
        bucket = F.pmod(bucket, F.lit(n_buckets))
        slotted_df = rows.withColumn(
            "_slot", bucket.cast("long") * SLOTS_PER_BUCKET + offset
        )
        sorted_df = slotted_df.repartition(n_buckets, *self.key).sortWithinPartitions(
            bucket, "_slot"
        )
        writer = sorted_df.write.format("parquet").options(**_WRITE_OPTIONS)
        with filesystem.making(self.spark, self.folder(segment)):
            if n_buckets == 1:
                writer.save(self.folder(segment))
            else:
                bucketed_writer = writer.bucketBy(n_buckets, *self.key).sortBy("_slot")
                bucketed_writer.saveAsTable(segment.name, path=self._location(segment))
        if (n_written := self._scan(segment).count()) != n_rows:
            raise OSError(
                f"a part is damaged: {segment.name} got {n_written} rows of {n_rows}"
            )
        filesystem.create_mark(self.spark, f"{self.folder(segment)}/{_COMPLETE}")

    def read(self, segment: Segment) -> DataFrame:
        """Read a segment, as a bucketed table if it has enough buckets to parallelize a join.

        Spark stores bucketing metadata in its catalog, which may not persist across sessions.
        """
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if segment.n_buckets < max(
            min(n_tasks, self.spark.sparkContext.defaultParallelism), 2
        ):
            return self._scan(segment).drop("_slot")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {segment.name} ({self.schema}, _slot long) USING parquet "
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {segment.n_buckets} BUCKETS LOCATION :path",
            {"path": self._location(segment)},
        )
        return self.spark.table(segment.name).drop("_slot")

    def look_up(self, segments: Sequence[Segment], rows: DataFrame) -> DataFrame | None:
        """Return the segment rows matching a key in `rows`, possibly with a few false positives.

        Return None if `rows` has more than `MAX_LOOKUP_ROWS` rows.
        """
        hashes = rows.select(*self._hashes()).take(MAX_LOOKUP_ROWS + 1)
        if len(hashes) > MAX_LOOKUP_ROWS:
            return None
        scans = [create_empty_df(self.spark, self.schema)]
        for segment in segments:
            slots = sorted(
                {
                    key_hash % segment.n_buckets * SLOTS_PER_BUCKET + offset
                    for key_hash, offset in hashes
                }
            )
            for start in range(0, len(slots), SLOTS_PER_SCAN):
                scans.append(
                    self._in_slots(segment, slots[start : start + SLOTS_PER_SCAN])
                )
        # Above this threshold, an IN list is pushed down to the page index only as a min/max range.
        pushdown_conf = {
            "spark.sql.parquet.pushdown.inFilterThreshold": str(SLOTS_PER_SCAN)
        }
        with configured(self.spark, pushdown_conf):
            return materialize(union_by_name(*scans), "found")

    def discard(self, segment: Segment) -> bool:
        """Delete a segment if this process wrote it, and return whether it was deleted."""
        was_deleted = filesystem.remove_if_made_here(self.spark, self.folder(segment))
        if was_deleted and segment.n_buckets > 1:
            self.spark.sql(f"DROP TABLE IF EXISTS {segment.name}")
        return was_deleted

    def _hashes(self) -> tuple[Column, Column]:
        """Return Spark's bucketing hash of the key, and the key's slot offset within its bucket."""
        schema = StructType.fromDDL(self.schema)
        key_columns = [F.col(name).cast(schema[name].dataType) for name in self.key]
        return F.hash(*key_columns), F.pmod(
            F.xxhash64(*key_columns), F.lit(SLOTS_PER_BUCKET)
        )

    def _in_slots(self, segment: Segment, slots: Sequence[int]) -> DataFrame:
        buckets = ",".join(
            sorted({f"{slot // SLOTS_PER_BUCKET:05d}" for slot in slots})
        )
        file_glob = "*" if segment.n_buckets == 1 else f"*_{{{buckets}}}.*"
        slot_literals = ", ".join(f"{slot}L" for slot in slots)
        return (
            self._scan(segment, file_glob)
            .filter(f"_slot IN ({slot_literals})")
            .drop("_slot")
        )

    def _scan(self, segment: Segment, file_glob: str = "*") -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _slot long")
        return reader.parquet(
            filesystem.literally(self.folder(segment)), pathGlobFilter=file_glob
        )

    def _location(self, segment: Segment) -> str:
        return filesystem.get_qualified_path(self.spark, self.folder(segment))
