"""Run the pipeline from search to report, for one run or many at once.

A run writes its batch and run metadata, then its report, then its ledger keys. Every write is
idempotent, so a run interrupted at any point can simply be rerun.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.frames import create_small_df
from postsieve.functions.dates import LOOKBACK_HOURS, lookback_label, report_label
from postsieve.operators import search
from postsieve.operators.cleaning import (
    batch_label,
    clean_batch,
    clean_runs,
    dedup_keep_first,
    is_undated,
    label_runs,
)
from postsieve.operators.novelty import keep_first_occurrences
from postsieve.operators.search import SearchSpec, validate_look_back
from postsieve.operators.unions import sum_by_key
from postsieve.plans.rebuild import NO_HISTORY, History, absorb_history
from postsieve.reports.collection import collection_totals
from postsieve.scratch import materialize_with_metrics
from postsieve.session import meanwhile
from postsieve.sources.batch_table import WriteResult
from postsieve.sources.boards import BoardClient, fetch_searches
from postsieve.sources.store import OUTCOMES_SCHEMA, Store, as_only_writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A run's ID, search time and lookback window (24 or 168 hours)."""

    run_id: int
    as_of: datetime
    hours: int

    def __post_init__(self) -> None:
        validate_look_back(self.hours)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this run as a single-row runs DataFrame."""
        row = (self.run_id, self.as_of.replace(tzinfo=None), self.hours)
        return create_small_df(
            spark, "run_id long, started_at timestamp_ntz, hours_old int", [row]
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Add this run's `run_id` and `batch_label` to each row."""
        labelled = batch_label(df, lookback_label(self.hours), self.as_of)
        return labelled.withColumn("run_id", F.lit(self.run_id).cast("long"))


@dataclass(frozen=True)
class ReportResult:
    """A report's stored new rows, its row counts, and the ledger size before and after."""

    rows: DataFrame
    n_total: int
    n_new: int
    ledger_before: int
    ledger_after: int

    @property
    def n_seen(self) -> int:
        """Number of rows filtered out as already seen."""
        return self.n_total - self.n_new

    def __str__(self) -> str:
        ledger_summary = (
            f"the ledger went from {self.ledger_before} to {self.ledger_after}"
        )
        return f"{self.n_total} rows: {self.n_seen} seen, {self.n_new} new; {ledger_summary}"


@as_only_writer
def collect(
    store: Store, source: DataFrame | BoardClient, spec: SearchSpec, run: Run
) -> WriteResult:
    """Search a feed or the live job boards, and store the run's cleaned batch and metadata."""
    runs = run.as_table(store.spark)
    if isinstance(source, DataFrame):
        hits = search.run_hits(source, spec, run.as_of, run.hours)
        hits, metrics = materialize_with_metrics(
            run.own(hits), "hits", n_hits=F.count("*")
        )
        with meanwhile(
            store.spark, lambda: _record_hits(store, hits, spec, runs, [run.run_id])
        ):
            batch = search.build_batches(
                hits, search.filter_recent(source, run.as_of, run.hours)
            )
            return store.write_raw_batch(
                run.own(batch), [run.run_id], metrics["n_hits"]
            )

    fetched = fetch_searches(source, spec, run.hours)
    order_by = ["search_idx", "hit_rank"]
    if n_failed := store.search_errors.write(fetched.errors, run.run_id).n_rows:
        log.warning("%d searches failed, see %s", n_failed, store.search_errors.path)
    counts = store.search_counts.write(fetched.counts, run.run_id).rows
    deduped = run.own(dedup_keep_first(fetched.results, order_by))
    _record(store, collection_totals(counts, deduped, runs), runs, [run.run_id])
    return store.write_raw_batch(
        run.own(clean_batch(fetched.results, order_by)), [run.run_id]
    )


@as_only_writer
def collect_all(
    store: Store, feed: DataFrame, spec: SearchSpec, runs: DataFrame
) -> WriteResult:
    """Like `collect`, but process every recorded run with a valid lookback in one pass over the feed."""
    valid_runs = runs.filter(F.col("hours_old").isin(*LOOKBACK_HOURS))
    hits, run_ids = search.all_run_hits(feed, spec, valid_runs), collect_run_ids(
        valid_runs
    )
    hits, metrics = materialize_with_metrics(hits, "hits", n_hits=F.count("*"))
    with meanwhile(
        store.spark, lambda: _record_hits(store, hits, spec, valid_runs, run_ids)
    ):
        batches = label_runs(search.build_batches(hits, feed), valid_runs)
        return store.write_raw_batch(batches, run_ids, metrics["n_hits"])


@as_only_writer
def store_results(store: Store, results: DataFrame, runs: DataFrame) -> WriteResult:
    """Clean the job board results and store each run's labelled batch and metadata."""
    row_counts = count_rows_per_run(results, runs)
    deduped = label_runs(
        dedup_keep_first(results, ["seq"], ["run_id", "job_url"]), runs
    )
    flagged = deduped.withColumn("_is_dated", ~is_undated(deduped))
    max_run_rows = max(row_counts.values(), default=0)
    write_result = store.write_raw_batch(
        flagged, list(row_counts), max_run_rows, keep="_is_dated"
    )

    totals = []
    for run_id, n_input in row_counts.items():
        n_undated = write_result.n_left_out[run_id]
        n_written = write_result.sizes[run_id]
        counts = (run_id, n_input, n_input - n_undated - n_written, n_undated)
        log.info(
            "run %d: %d rows in, %d duplicates, %d undated, %d kept", *counts, n_written
        )
        totals.append((*counts, None))
    schema = "run_id long, n_found long, n_duplicates long, n_undated long, n_empty_searches long"
    _record(store, create_small_df(store.spark, schema, totals), runs, list(row_counts))
    return write_result


@as_only_writer
def write_report(store: Store, batch: WriteResult) -> WriteResult:
    """Write the unseen rows of stored batches without updating the ledger."""
    store.ledger.require()
    new_rows = store.ledger.unseen(batch.rows)
    if len(batch.ids) > 1:
        new_rows = keep_first_occurrences(new_rows, store.ledger.key)
    if "batch_label" in new_rows.columns:
        new_rows = new_rows.withColumn(
            "batch_label", report_label(F.col("batch_label"))
        )
    report = store.write_new_batch(
        new_rows, batch.ids, max(batch.sizes.values(), default=0)
    )
    if recorded_ids := sorted(set(batch.ids) & set(store.runs.ids())):
        outcomes = [
            (rid, batch.sizes[rid] - report.sizes[rid], report.sizes[rid])
            for rid in recorded_ids
        ]
        store.outcomes.write_all(
            create_small_df(store.spark, OUTCOMES_SCHEMA, outcomes), recorded_ids
        )
    return report


@as_only_writer
def emit_new(store: Store, batch: WriteResult | None = None) -> ReportResult:
    """Report the unseen rows of stored batches (the latest by default), then update the ledger.

    Raises:
        MissingLedgerError: the store has no ledger yet.
        MissingInputError: the store has no batch.
    """
    if batch is None:
        store.ledger.require()
        batch = store.batches.stored(store.batches.ids()[-1:])
    report = write_report(store, batch)
    return commit_to_ledger(store, report, report.rows, batch.n_rows)


def commit_to_ledger(
    store: Store, report: WriteResult, keys: DataFrame, n_total: int
) -> ReportResult:
    """Add the distinct `keys` of a stored report to the ledger, marking its runs as finished."""
    n_before = store.ledger.size()
    n_added = store.ledger.record(keys, report.ids)
    result = ReportResult(
        report.rows, n_total, report.n_rows, n_before, n_before + n_added
    )
    log.info("filtered %s", result)
    return result


@as_only_writer
def run_cycle(
    store: Store,
    source: DataFrame | BoardClient,
    spec: SearchSpec,
    run: Run,
    history: History = NO_HISTORY,
) -> ReportResult:
    """Rebuild the ledger, collect a batch, report its new rows and commit their keys to the ledger.

    A failing stage raises, so later stages do not run.
    """
    absorb_history(store, history)
    return emit_new(store, collect(store, source, spec, run))


@as_only_writer
def backfill(store: Store, results: DataFrame) -> ReportResult:
    """Clean, store and filter all runs in `results` in one pass, as if processed sequentially."""
    row_counts = count_rows_per_run(results)
    max_run_rows = max(row_counts.values(), default=0)
    return emit_new(
        store,
        store.write_raw_batch(clean_runs(results), list(row_counts), max_run_rows),
    )


def unfinished_runs(store: Store) -> list[int]:
    """Return the IDs of runs that stored a batch but are missing their report or ledger update."""
    finished_ids = set(store.reports.ids()) & set(store.ledger.run_ids())
    return [run_id for run_id in store.batches.ids() if run_id not in finished_ids]


@as_only_writer
def resume(store: Store) -> ReportResult | None:
    """Resume any unfinished runs using only the stored state."""
    run_ids = unfinished_runs(store)
    return emit_new(store, store.batches.stored(run_ids)) if run_ids else None


def collect_run_ids(df: DataFrame) -> Sequence[int]:
    """Collect the distinct run IDs to the driver, one per output folder to be written."""
    return list(count_rows_per_run(df))


def count_rows_per_run(df: DataFrame, runs: DataFrame | None = None) -> dict[int, int]:
    """Return row counts in ascending run ID order, with 0 for any of `runs` that has no rows."""
    count_dfs = [df.select("run_id", F.lit(1).alias("n_rows"))]
    count_dfs += [] if runs is None else [runs.select("run_id")]
    return dict(sorted(sum_by_key(["run_id"], *count_dfs).collect()))


def _record_hits(
    store: Store,
    hits: DataFrame,
    spec: SearchSpec,
    runs: DataFrame,
    run_ids: Sequence[int],
) -> None:
    counts = store.search_counts.write_all(
        search.count_per_search(hits, spec, runs), run_ids
    ).rows
    deduped = dedup_keep_first(hits, search.HIT_ORDER, ["run_id", "job_url"])
    _record(store, collection_totals(counts, deduped, runs), runs, run_ids)


def _record(
    store: Store, totals: DataFrame, runs: DataFrame, run_ids: Sequence[int]
) -> None:
    """Write per-run totals, with start times and labels for those present in `runs`."""
    run_times = runs.select("run_id", "started_at", "hours_old")
    labelled = batch_label(
        run_times, lookback_label(F.col("hours_old")), F.col("started_at")
    )
    labelled = labelled.withColumn("report_label", report_label(F.col("batch_label")))
    store.runs.write_all(totals.join(labelled, "run_id", "left"), run_ids)
