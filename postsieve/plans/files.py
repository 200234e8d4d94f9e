"""Jobs that filter, view, import, export and audit the CSV files in a data folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.columns import VIEW_COLUMNS
from postsieve.frames import quoted, create_small_df
from postsieve.operators.cleaning import newest_first_order
from postsieve.operators.joins import salted_join
from postsieve.operators.novelty import distinct_keys, keep_first_file_occurrences
from postsieve.operators.settings import filter_by_settings
from postsieve.plans.cycle import ReportResult, commit_to_ledger
from postsieve.reports.files import audit_files
from postsieve.reports.views import view_columns
from postsieve.scratch import materialize_with_metrics, write_table
from postsieve.sources.batch_table import BatchTable, WriteResult
from postsieve.sources.csv_folder import OUTPUT_FILES, RAW_FILES, latest_path, matches
from postsieve.sources.csv_records import (
    parse_fields,
    get_rejected_files,
    scan_batch,
    skip_bad_files,
    stage_records,
    cast_posting_columns,
)
from postsieve.sources.store import Store, as_only_writer

log = logging.getLogger(__name__)


@as_only_writer
def filter_batch(
    store: Store, batch: DataFrame, run_id: int | None = None
) -> ReportResult:
    """Report one file's unseen records and add their URLs to the ledger.

    `batch` comes from `scan_batch` or `latest_batch`. Records are not deduplicated, and the report
    keeps all the file's columns. Pass the `run_id` of an earlier call to rerun it.

    Raises:
        MissingLedgerError: the store has no ledger yet.
    """
    store.ledger.require()
    run_id = store.next_run_id() if run_id is None else run_id
    batch, metrics = materialize_with_metrics(batch, "batch", n_total=F.count("*"))
    seen_urls = store.ledger.seen_among(batch, run_id)
    all_cols = list(map(quoted, batch.columns))
    new_rows = salted_join(
        batch, seen_urls, ["job_url"], "left_anti", spread_by=all_cols
    )
    return _write_report_and_commit(store, new_rows, metrics["n_total"], run_id)


@as_only_writer
def filter_files(
    store: Store,
    files: DataFrame,
    paths: Sequence[str] | None = None,
    run_id: int | None = None,
) -> ReportResult:
    """Filter the given files, or all raw files, in one pass, as if processed oldest first.

    The report identifies each source file by `path`. Every file's status is written to
    `store.file_log`, with `missing` for a requested path that matches no file.
    """
    store.ledger.require()
    run_id = store.next_run_id() if run_id is None else run_id
    if paths is None:
        records, statuses = stage_records(files.filter(matches(RAW_FILES)))
    else:
        requested = create_small_df(store.spark, "path string", zip(set(paths)))
        records, staged_statuses = stage_records(
            filter_by_settings(files, requested, "path", spread_by=["path"])
        )
        statuses = requested.join(staged_statuses, "path", "left").fillna(
            {"status": "missing"}
        )

    new_rows = keep_first_file_occurrences(
        records, store.ledger.seen_among(records, run_id)
    )
    report = _write_report_and_commit(
        store, parse_fields(new_rows), records.count(), run_id
    )
    log_result = store.file_log.write(statuses, run_id)
    if n_skipped := get_rejected_files(log_result.rows).count():
        log.warning(
            "skipped %d files, see %s", n_skipped, store.file_log.folder(run_id)
        )
    return report


def view_output(
    files: DataFrame, name: str | None = None, required: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Return the location, URL, company and title from a report file (the latest by default).

    A bare file name is resolved against the output folder. Missing columns are filled with nulls.

    Raises:
        InputError: the file is missing or unusable, or lacks one of the `required` columns.
    """
    if name is None:
        path = latest_path(files, OUTPUT_FILES)
    else:
        path = name if "/" in name else f"output/{name}"
    records = scan_batch(files, path, required)
    missing_cols = [column for column in VIEW_COLUMNS if column not in records.columns]
    return view_columns(
        records.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
    )


def import_history(files: DataFrame, folder: str) -> DataFrame:
    """Load all raw files into the typed table `folder/history`, listing bad files in `folder/skipped`.

    Unrecognized columns are kept as strings in the `extra_columns` map.
    """
    records, skipped = skip_bad_files(files)
    write_table(skipped, f"{folder}/skipped")
    return write_table(cast_posting_columns(records), f"{folder}/history")


def export_csv(batches: DataFrame, run_ids: Sequence[int], folder: str) -> WriteResult:
    """Write the batches or reports of these runs as CSV, newest rows first, one subfolder per run.

    CSV does not support map columns, so `extra_columns` is serialized as JSON.
    """
    if "extra_columns" in batches.columns:
        batches = batches.withColumn("extra_columns", F.to_json("extra_columns"))
    export_table = BatchTable(batches.sparkSession, folder, file_format="csv")
    return export_table.write_all(batches, run_ids, newest_first_order(batches))


def audit_folder(files: DataFrame, folder: str) -> DataFrame:
    """Write every file's status to `folder/audit`, and list unusable files in `folder/rejected`."""
    audit = write_table(audit_files(files), f"{folder}/audit")
    write_table(
        get_rejected_files(audit.filter(F.col("status") != "ignored")),
        f"{folder}/rejected",
    )
    return audit


def _write_report_and_commit(
    store: Store, new_rows: DataFrame, n_total: int, run_id: int
) -> ReportResult:
    new_rows = new_rows.withColumn("run_id", F.lit(run_id).cast("long"))
    report = store.file_reports.write_all(
        new_rows, [run_id], newest_first_order(new_rows), n_total
    )
    return commit_to_ledger(
        store, report, distinct_keys(report.rows, ["run_id", "job_url"]), n_total
    )
