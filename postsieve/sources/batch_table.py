"""A table partitioned by batch ID, where each write overwrites whole partitions."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import filesystem
from postsieve.errors import MissingInputError
from postsieve.frames import create_empty_df, quoted
from postsieve.scratch import materialize

# Spreadsheet-compatible CSV that round-trips losslessly. Spark's defaults would trim spaces,
# escape quotes with a backslash, drop NUL characters and split records at quoted line breaks.
CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {"parquet": {"mergeSchema": True}, "csv": CSV_OPTIONS}

# Batches known to fit this limit are sorted in one task, which avoids range partition sampling.
ROWS_PER_TASK = 200_000
# A frequency sketch with this many counters gives exact row counts for up to this many batches.
MAX_BATCHES_PER_WRITE = 99_999

_COMMITS_DIR = "_commits"
_COMMIT_LOG_MARKER = "_RECORDED"
_BEING_REPLACED = -1


class _CommitRecord(NamedTuple):
    """A commit log entry for one batch write attempt, encoded in the name of an empty file."""

    batch_id: int
    attempt: int
    n_rows: int


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. `rows` reads the written files instead of recomputing them.

    `sizes` holds the row count per batch, and `n_left_out` counts the rows filtered out by `keep`.
    """

    rows: DataFrame
    sizes: dict[int, int]
    n_left_out: Counter[int] = field(default_factory=Counter)

    @property
    def ids(self) -> list[int]:
        """The batch IDs in ascending order, including empty batches."""
        return sorted(self.sizes)

    @property
    def n_rows(self) -> int:
        """The total row count across all batches."""
        return sum(self.sizes.values())


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table that stores batches under `path/<id_column>=<id>`.

    A batch is visible only once it has a commit record, written after Spark has moved its partition
    into place. A partially moved partition, which can occur on object stores, is therefore ignored.
    A write that fails before the move leaves existing batches unchanged, and rewriting a batch is
    always safe. If `is_disposable` is set, the process that wrote a batch can `discard` it.
    """

    spark: SparkSession
    path: str
    id_column: str = "run_id"
    file_format: str = "parquet"
    is_disposable: bool = False

    def sizes(self) -> dict[int, int]:
        """Return row counts of committed batches in ID order. The commit log avoids a Spark job."""
        prefix = f"{self.id_column}="
        names = filesystem.child_names(self.spark, self.path)
        ids = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        if ids and _COMMIT_LOG_MARKER not in names:
            # Treat partitions written without a commit log as committed.
            counts = self.read(ids).groupBy(self.id_column).count().collect()
            return dict.fromkeys(ids, 0) | dict(counts)
        logged = (
            {record.batch_id: record.n_rows for record in self._records()}
            if ids
            else {}
        )
        return {
            n: logged[n]
            for n in ids
            if logged.get(n, _BEING_REPLACED) != _BEING_REPLACED
        }

    def ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order, including empty batches."""
        return list(self.sizes())

    def folder(self, batch_id: int) -> str:
        """Return a batch's partition directory, which any reader of the file format can open."""
        return f"{self.path}/{self.id_column}={batch_id}"

    def read(
        self, ids: Iterable[int] | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given batches, or all by default. `schema` is required if there are none."""
        folders = [
            self.folder(batch_id) for batch_id in (self.ids() if ids is None else ids)
        ]
        if not folders and schema is None:
            raise MissingInputError(f"no batch is stored in {self.path}")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(
            basePath=self.path, **FORMAT_OPTIONS[self.file_format]
        )
        rows = reader.load(
            list(map(filesystem.literally, folders)), self.file_format, schema
        )
        return rows.withColumn(self.id_column, F.col(self.id_column).cast("long"))

    def stored(self, ids: Sequence[int]) -> WriteResult:
        """Return a `WriteResult` for batches committed by an earlier job."""
        sizes = self.sizes()
        if missing := sorted(set(ids) - set(sizes)):
            raise MissingInputError(
                f"{self.folder(missing[0])} does not exist or is incomplete"
            )
        return WriteResult(
            self.read(ids), {batch_id: sizes[batch_id] for batch_id in ids}
        )

    def read_latest(self) -> DataFrame:
        """Read the batch with the highest ID and drop the ID column. A batch must exist."""
        return self.read(self.ids()[-1:]).drop(self.id_column)

    def next_id(self) -> int:
        """Return the ID that follows the highest committed batch ID."""
        return max(self.ids(), default=0) + 1

    def write_next(self, rows: DataFrame, keep: str | None = None) -> WriteResult:
        """Append `rows` as a new batch."""
        return self.write(rows, self.next_id(), keep=keep)

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        order: Sequence[Column] = (),
        keep: str | None = None,
    ) -> WriteResult:
        """Write `rows` as a single batch, which may be empty."""
        batch = rows.withColumn(self.id_column, F.lit(batch_id).cast("long"))
        return self.write_all(batch, [batch_id], order, keep=keep)

    def write_all(
        self,
        rows: DataFrame,
        ids: Sequence[int] = (),
        order: Sequence[Column] = (),
        largest: float = math.inf,
        keep: str | None = None,
    ) -> WriteResult:
        """Write rows partitioned by their batch ID column, overwriting only those batches.

        `ids`, if given, must list every batch; those without rows are written empty. With `order`,
        each batch is sorted across its files in file name order; a large batch then spans many
        tasks, and a small one produces a single file. Without it there is no shuffle.
        `largest` is an upper bound on the rows per batch, if known. `keep` names a boolean column
        that is not written; rows where it is false are counted and filtered out.
        """
        committed_ids = self._keep_records()
        if (
            not ids
            or len(ids) > MAX_BATCHES_PER_WRITE
            or committed_ids.intersection(ids)
        ):
            # Most failures occur while computing rows, so materialize before modifying any batch.
            rows = materialize(rows, "batches")
            ids = ids or [
                id_ for (id_,) in rows.select(self.id_column).distinct().collect()
            ]

        ids, sizes, n_dropped = sorted(ids), {}, Counter()
        for start in range(0, len(ids), MAX_BATCHES_PER_WRITE):
            chunk = ids[start : start + MAX_BATCHES_PER_WRITE]
            in_chunk = F.col(self.id_column).between(chunk[0], chunk[-1])
            self._record(
                dict.fromkeys(committed_ids.intersection(chunk), _BEING_REPLACED)
            )
            with self._making(map(self.folder, chunk)):
                df = self._placed(
                    rows if chunk == ids else rows.filter(in_chunk), order, largest
                )
                written_counts, dropped_counts = self._write(df, chunk, order, keep)
            self._record(written_counts)
            sizes = sizes | written_counts
            n_dropped = n_dropped + dropped_counts
        output = rows.drop(keep) if keep else rows
        stored = self.read(sorted(sizes), output.schema).selectExpr(
            *map(quoted, output.columns)
        )
        return WriteResult(stored, sizes, n_dropped)

    def discard(self, ids: Sequence[int]) -> list[int]:
        """Delete the given batches if this process wrote them, and return the remaining IDs."""
        skipped = [
            n
            for n in ids
            if not filesystem.remove_if_made_here(self.spark, self.folder(n))
        ]
        if deleted := set(ids) - set(skipped):
            for record in self._records():
                if record.batch_id in deleted:
                    filesystem.remove_if_made_here(
                        self.spark, self._record_path(record)
                    )
        return skipped

    def _write(
        self,
        rows: DataFrame,
        ids: Sequence[int],
        order: Sequence[Column],
        keep: str | None,
    ) -> tuple[dict[int, int], Counter[int]]:
        """Overwrite the given batches and return their written and dropped row counts."""
        observation = Observation()
        conditions = [keep, f"NOT {keep}"] if keep else ["true"]
        counts = (F.expr(self._count_by_id(condition, ids)) for condition in conditions)
        output = rows.observe(observation, F.array(*counts).alias("counts"))
        if keep:
            output = output.filter(keep).drop(keep)
        (
            self._writer(output.sortWithinPartitions(self.id_column, *order))
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.id_column)
            .save(self.path)
        )
        sizes, *dropped_counts = (
            {batch_id: n for batch_id, n in pairs if batch_id is not None and n}
            for pairs in observation.get["counts"]
        )
        if empty_ids := sorted(set(ids) - set(sizes)):
            self._write_empty(create_empty_df(self.spark, output.schema), empty_ids)
        return dict.fromkeys(ids, 0) | sizes, Counter(*dropped_counts)

    def _keep_records(self) -> set[int]:
        """Enable the commit log, backfilling existing batches, and return the committed IDs."""
        sizes = self.sizes()
        marker_path = f"{self.path}/{_COMMIT_LOG_MARKER}"
        if not sizes or not filesystem.exists(self.spark, marker_path):
            self._record(sizes)
            filesystem.create_mark(self.spark, marker_path)
        return set(sizes)

    def _records(self) -> list[_CommitRecord]:
        """Return all commit records, sorted by batch ID and then attempt."""
        names = filesystem.child_names(self.spark, f"{self.path}/{_COMMITS_DIR}")
        return sorted(_CommitRecord(*map(int, name.split("_"))) for name in names)

    def _record(self, sizes: Mapping[int, int]) -> None:
        attempts = (
            {record.batch_id: record.attempt for record in self._records()}
            if sizes
            else {}
        )
        records = (
            _CommitRecord(n, attempts.get(n, 0) + 1, n_rows)
            for n, n_rows in sizes.items()
        )
        with self._making(paths := list(map(self._record_path, records))):
            for path in paths:
                filesystem.create_mark(self.spark, path)

    def _record_path(self, record: _CommitRecord) -> str:
        return f"{self.path}/{_COMMITS_DIR}/{'_'.join(map(str, record))}"

    def _making(self, paths: Iterable[str]) -> ExitStack:
        stack = ExitStack()
        for path in paths if self.is_disposable else ():
            stack.enter_context(filesystem.making(self.spark, path))
        return stack

    def _placed(
        self, rows: DataFrame, order: Sequence[Column], largest: float
    ) -> DataFrame:
        if not order:
            return rows
        if largest <= ROWS_PER_TASK:
            return rows.repartition(self.id_column)
        return rows.repartitionByRange(self.id_column, *order)

    def _count_by_id(self, condition: str, ids: Sequence[int]) -> str:
        """Build SQL for an array of (batch ID, count of rows matching `condition`) pairs."""
        if len(ids) == 1:
            return f"array(struct({ids[0]}L AS id, count_if({condition}) AS n))"
        capacity = MAX_BATCHES_PER_WRITE + 1
        return f"approx_top_k(IF({condition}, {self.id_column}, NULL), {capacity}, {capacity})"

    def _write_empty(self, like: DataFrame, ids: Sequence[int]) -> None:
        """Write empty batches, copying the first for any new partitions to avoid extra jobs."""
        for batch_id in ids:
            if batch_id == ids[0] or filesystem.exists(
                self.spark, self.folder(batch_id)
            ):
                self._writer(like.drop(self.id_column)).save(self.folder(batch_id))
            else:
                filesystem.copy_folder(
                    self.spark, self.folder(ids[0]), self.folder(batch_id)
                )

    def _writer(self, rows: DataFrame):
        options = FORMAT_OPTIONS[self.file_format]
        return rows.write.format(self.file_format).options(**options).mode("overwrite")
