"""The persistent ledger of seen keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import filesystem
from postsieve.errors import MissingLedgerError
from postsieve.frames import fits_broadcast
from postsieve.operators.joins import join_on, prefilter_by_keys
from postsieve.operators.novelty import (
    distinct_keys,
    non_null_keys,
    unseen_by_other_runs,
)
from postsieve.operators.unions import union_by_name
from postsieve.sources.batch_table import BatchTable, WriteResult
from postsieve.sources.compacting_table import CompactingTable, TableLayout
from postsieve.sources.lease import Lease
from postsieve.sources.manifest import Manifest


class Ledger:
    """An append-only set of keys, each attributed to the run that first reported it.

    Each write appends one numbered part containing only new keys, so an interrupted write leaves
    the ledger unchanged. A run's own keys do not count as seen for that run, so a rerun reports the
    same rows. Parts are compacted as they accumulate. Every write holds a `lease`, so two writers
    cannot claim the same part number.

    Attributes:
        manifest: the raw files whose URLs have been imported into the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str = "job_url string",
        lease: Lease | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = StructType.fromDDL(key_schema).fieldNames()
        self.manifest = Manifest(spark, f"{path}/manifest")
        self._lease = lease or Lease(spark, path)
        parts = BatchTable(spark, f"{path}/parts", "part", is_disposable=True)
        schema = f"{key_schema}, first_run_id long"
        self._table = CompactingTable(parts, f"{path}/compacted", schema, self.key)

    def exists(self) -> bool:
        """Return whether the ledger has been created, even if it is empty."""
        return bool(self.layout().parts)

    def layout(self) -> TableLayout:
        """Return the segments and uncompacted parts that store the keys."""
        return self._table.layout()

    def size(self) -> int:
        """Return the number of keys without scanning the data."""
        return self.layout().n_rows

    def require(self) -> None:
        """Raise `MissingLedgerError` if the ledger does not exist."""
        if not self.exists():
            raise MissingLedgerError(
                f"there is no ledger in {self.path}; run `seen` first"
            )

    def run_ids(self) -> list[int]:
        """Return the IDs of runs whose keys have all been recorded."""
        return sorted(map(int, filesystem.child_names(self.spark, f"{self.path}/runs")))

    def entries(self) -> DataFrame:
        """Return one row per key with the `first_run_id` that reported it (null if imported)."""
        return union_by_name(*self._table.sections())

    def seen_among(self, df: DataFrame, run_id: int) -> DataFrame:
        """Return the keys that count as seen for a run, filtered to `df` unless broadcastable."""

        def get_seen_keys(section: DataFrame) -> DataFrame:
            seen_keys = section.filter(
                ~F.col("first_run_id").eqNullSafe(run_id)
            ).select(*self.key)
            if fits_broadcast(seen_keys):
                return seen_keys
            return join_on(
                seen_keys, distinct_keys(df, self.key), self.key, "left_semi"
            )

        return union_by_name(*map(get_seen_keys, self._table.sections(near=df)))

    def unseen(self, batches: DataFrame) -> DataFrame:
        """Filter stored, cleaned batches to rows whose key is null, new or from their own run."""
        unseen_df = batches
        for section in self._table.sections(near=batches):
            unseen_df = unseen_by_other_runs(
                unseen_df, prefilter_by_keys(section, batches, self.key), self.key
            )
        return unseen_df

    def next_part(self) -> int:
        """Return the part number for the next write."""
        return max(self.layout().parts.stop, 1)

    def absorb(self, df: DataFrame) -> WriteResult:
        """Import the keys of rows seen elsewhere, creating the ledger if needed.

        The result's `n_left_out` is the number of distinct keys already in the ledger.
        """
        keys = distinct_keys(df, self.key).withColumn("_is_new", F.lit(True))
        with self._lease.held():
            for section in self._table.sections(near=df) if self.exists() else ():
                existing_keys = prefilter_by_keys(section, df, self.key).selectExpr(
                    *self.key, "true AS _known"
                )
                keys = join_on(keys, existing_keys, self.key, "left")
                keys = keys.selectExpr(
                    *self.key, "_is_new AND _known IS NULL AS _is_new"
                )
            return self._append(
                keys.withColumn("first_run_id", F.lit(None)), keep="_is_new"
            )

    def record(self, reported_df: DataFrame, run_ids: Sequence[int]) -> int:
        """Append the new keys these runs reported and return the number added. Keys must be unique.

        Existing keys are read only for possible reruns, as no other run can have recorded any yet.
        """
        keys = non_null_keys(reported_df, [*self.key, "run_id"]).toDF(
            *self.key, "first_run_id"
        )
        with self._lease.held():
            attempted_run_ids = filesystem.child_names(
                self.spark, f"{self.path}/reached"
            )
            max_run_id = max(
                [*map(int, attempted_run_ids), *self.run_ids()], default=-math.inf
            )
            if rerun_ids := [run_id for run_id in run_ids if run_id <= max_run_id]:
                existing_keys = union_by_name(*self._table.sections(near=reported_df))
                existing_keys = existing_keys.filter(
                    F.col("first_run_id").isin(rerun_ids)
                )
                keys = join_on(keys, existing_keys, self.key, "left_anti")
            if run_ids:
                filesystem.make_folder(
                    self.spark, f"{self.path}/reached/{max(run_ids)}"
                )
            result = self._append(keys)
            for run_id in run_ids:
                filesystem.create_mark(self.spark, f"{self.path}/runs/{run_id}")
        return result.n_rows

    def compact(self, n_buckets: int | None = None) -> list[str]:
        """Compact pending parts, or rewrite everything into `n_buckets`, and clean up old data.

        A process deletes only the data it wrote. Superseded directories written by other processes
        are returned; they are no longer read and are safe to delete.
        """
        self.require()
        with self._lease.held():
            if n_buckets:
                self._table.rewrite(n_buckets)
            else:
                self._table.compact()
            return self._table.retire()

    def _append(self, entries: DataFrame, keep: str | None = None) -> WriteResult:
        typed_df = entries.withColumn(
            "first_run_id", F.col("first_run_id").cast("long")
        )
        result = self._table.parts.write(typed_df, self.next_part(), keep=keep)
        self._table.compact_if_due()
        return result
