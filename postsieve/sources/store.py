"""The state that one installation persists between runs."""

import math
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators.cleaning import newest_first_order
from postsieve.sources.batch_table import BatchTable, WriteResult
from postsieve.sources.lease import Lease
from postsieve.sources.ledger import Ledger

RUNS_SCHEMA = (
    "run_id long, started_at timestamp_ntz, hours_old int, batch_label string, "
    "report_label string, n_empty_searches long, n_found long, n_duplicates long, n_undated long"
)
OUTCOMES_SCHEMA = "run_id long, n_seen long, n_new long"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")


class Store:
    """Parquet tables under one root folder, for one writer at a time.

    Attributes:
        lease: the exclusive write lease, held by every writing job while it runs.
        batches: the cleaned batch of each run.
        reports: the rows that each run reported as new.
        runs: each collected run's start time, labels and cleaning counts, including empty runs.
        outcomes: the number of rows filtered out and reported, for each of those runs.
        search_counts: the row count per search and run, including zeros.
        file_reports: the reports of runs that filtered CSV files, with values kept as strings.
        file_log: the status of every input file of those runs.
        search_errors: the searches that failed in each run on the live boards.
        breakdowns: the URLs per source, for each ledger rebuild.
        rejects: the skipped files, for each ledger part ingested from raw files.
        quarantine: the rows that cleaning removed from each run.
        versions: versioned snapshots of the change history of all postings.
        ledger: the keys seen so far.
        ledger_filters, ledger_sketches: versioned snapshots of two compact ledger summaries.
        run_sketches: a sketch of each run's URLs.
    """

    def __init__(
        self, spark: SparkSession, root: str, key_schema: str = "job_url string"
    ):
        self.spark = spark
        self.root = root
        self.lease = Lease(spark, f"{root}/writers")
        self.batches = BatchTable(spark, f"{root}/batches")
        self.reports = BatchTable(spark, f"{root}/reports")
        self.runs = BatchTable(spark, f"{root}/runs")
        self.outcomes = BatchTable(spark, f"{root}/outcomes")
        self.search_counts = BatchTable(spark, f"{root}/search_counts")
        self.file_reports = BatchTable(spark, f"{root}/file_reports")
        self.file_log = BatchTable(spark, f"{root}/file_log")
        self.search_errors = BatchTable(spark, f"{root}/search_errors")
        self.breakdowns = BatchTable(spark, f"{root}/breakdowns", "edition")
        self.rejects = BatchTable(spark, f"{root}/rejects", "part")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")
        self.versions = BatchTable(spark, f"{root}/versions", "edition")
        self.ledger = Ledger(spark, f"{root}/ledger", key_schema, self.lease)
        self.ledger_filters = BatchTable(spark, f"{root}/ledger_filters", "edition")
        self.ledger_sketches = BatchTable(spark, f"{root}/ledger_sketches", "edition")
        self.run_sketches = BatchTable(spark, f"{root}/run_sketches")

    def run_records(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Return one row per run (default: all). Unfiltered runs have null `n_seen` and `n_new`."""

        def read_runs(table: BatchTable, schema: str) -> DataFrame:
            selected_ids = (
                None if run_ids is None else sorted(set(run_ids) & set(table.ids()))
            )
            return table.read(selected_ids, schema)

        outcomes = read_runs(self.outcomes, OUTCOMES_SCHEMA)
        return read_runs(self.runs, RUNS_SCHEMA).join(outcomes, "run_id", "left")

    def next_run_id(self) -> int:
        """Return an id greater than that of every run that wrote a batch or completed.

        An interrupted file filtering run has done neither, so a retry overwrites its report.
        """
        return max(self.batches.ids() + self.ledger.run_ids(), default=0) + 1

    def write_raw_batch(
        self,
        batches: DataFrame,
        run_ids: Sequence[int],
        max_batch_size: float = math.inf,
        keep: str | None = None,
    ) -> WriteResult:
        """Write the cleaned batches, sorted newest first, overwriting only the given runs."""
        return self.batches.write_all(
            batches, run_ids, newest_first_order(batches), max_batch_size, keep
        )

    def write_new_batch(
        self,
        new_rows: DataFrame,
        run_ids: Sequence[int],
        max_batch_size: float = math.inf,
    ) -> WriteResult:
        """Write the reports, even if empty, sorted newest first, overwriting only the given runs."""
        return self.reports.write_all(
            new_rows, run_ids, newest_first_order(new_rows), max_batch_size
        )


def as_only_writer(
    job: Callable[Concatenate[Store, _Arguments], _Result],
) -> Callable[Concatenate[Store, _Arguments], _Result]:
    """Wrap a job to hold its store's lease, raising `ConcurrentWriteError` if another job has it."""

    @wraps(job)
    def run_with_lease(
        store: Store, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> _Result:
        with store.lease.held():
            return job(store, *args, **kwargs)

    return run_with_lease
