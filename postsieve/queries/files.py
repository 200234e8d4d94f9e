"""Jobs that read or write CSV."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import BATCH_COLUMNS, POSTING_TYPES, RESULT_COLUMNS, VIEW_COLUMNS
from postsieve.errors import InputError, MissingInputError
from postsieve.frames import create_empty_df
from postsieve.operators.cleaning import clean_runs
from postsieve.operators.settings import filter_by_settings
from postsieve.operators.unions import union_by_name
from postsieve.plans import files as file_jobs
from postsieve.plans import rebuild
from postsieve.plans.cycle import emit_new, collect_run_ids, store_results
from postsieve.plans.publish import publish_runs
from postsieve.queries.common import create_empty_store, create_seeded_store
from postsieve.reports import files as file_reports
from postsieve.reports.views import view_columns
from postsieve.scratch import materialize, scratch_folder
from postsieve.sources import csv_records
from postsieve.sources.csv_folder import OUTPUT_FILES, RAW_FILES, matches, read_folder
from postsieve.sources.ledger_export import scan_ledger, write_ledger
from postsieve.sources.tables import Tables

log = logging.getLogger(__name__)

# Columns returned by the file filter queries. The stored report retains all columns.
FILTERED_COLUMNS = tuple(
    name for name in BATCH_COLUMNS if name not in ("apply_url", "is_remote", "salary")
)


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge URLs from all valid raw files into the existing ledger and return the result."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables)
    rebuild.rebuild_ledger(store, rebuild.History(tables.files))
    return store.ledger.entries().select("job_url")


def filter_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen records from the most recently modified raw file and update the ledger."""
    tables = Tables(spark, data_dir)

    def build_report() -> DataFrame:
        batch = csv_records.latest_batch(tables.files)
        return file_jobs.filter_batch(create_seeded_store(tables), batch).rows

    return _read_or_empty(spark, build_report, FILTERED_COLUMNS)


def filter_file_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen records from each raw file, oldest first, and update the ledger."""
    tables = Tables(spark, data_dir)
    report = file_jobs.filter_files(create_seeded_store(tables), tables.files)
    return report.rows.select("path", *FILTERED_COLUMNS)


def view_latest_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location, URL, company and title from the most recently modified report file."""
    files = Tables(spark, data_dir).files
    return _read_or_empty(spark, lambda: file_jobs.view_output(files), VIEW_COLUMNS)


def view_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location, URL, company, title and file path from all valid report files."""
    records = csv_records.scan_history(Tables(spark, data_dir).files, OUTPUT_FILES)
    return view_columns(records, "path")


def import_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid raw files into one typed table, allowing for differing headers."""
    files = Tables(spark, data_dir).files
    history = file_jobs.import_history(files, scratch_folder(spark, "import"))
    return history.select("path", *BATCH_COLUMNS)


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in the data folder would be processed, or why it is skipped."""
    return file_jobs.audit_folder(
        Tables(spark, data_dir).files, scratch_folder(spark, "audit")
    )


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs per raw file, across raw files, in the existing ledger and in total."""
    tables = Tables(spark, data_dir)
    return file_reports.source_breakdown(_build_raw_url_index(tables), tables.seen)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in raw files: each column's presence, positions and date range."""
    return file_reports.header_drift(Tables(spark, data_dir).files)


def removable_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw files that can be archived without affecting a rebuild. Nothing is deleted."""
    tables = Tables(spark, data_dir)
    return file_reports.removable_files(_build_raw_url_index(tables), tables.seen)


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize URL overlap between the ledger, raw files, reports and search results."""
    tables = Tables(spark, data_dir)
    return file_reports.reconcile_ledger(tables.seen, tables.files, tables.results)


def unreported_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs that were stored in a raw file but never reported."""
    tables = Tables(spark, data_dir)
    return file_reports.unreported_urls(tables.files, tables.seen)


def export_batches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cleaned batch as CSV, newest rows first, and read it back with typed columns."""
    results = Tables(spark, data_dir).results
    folder = scratch_folder(spark, "export")
    exported = file_jobs.export_csv(
        clean_runs(results), collect_run_ids(results), folder
    )
    return exported.rows.select(*RESULT_COLUMNS)


def publish_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and filter all recorded runs, write them as a data folder, and read every file back."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "published")
    store = create_seeded_store(tables)
    results = filter_by_settings(
        tables.results, tables.runs, "run_id", spread_by=["seq"]
    )
    # CSV cannot distinguish empty strings from nulls, so set empty URLs to null before cleaning.
    results = results.withColumn("job_url", F.nullif("job_url", F.lit("")))
    runs = tables.runs.filter(F.col("run_id").isin(collect_run_ids(results)))
    emit_new(store, store_results(store, results, runs))
    publish_runs(store, folder)

    records = csv_records.split_records(read_folder(spark, folder))
    casts = (
        F.col(name).try_cast(POSTING_TYPES.get(name, "string"))
        for name in BATCH_COLUMNS
    )
    row_no = (F.col("record_no") + 1).cast("long").alias("record_no")
    return csv_records.parse_fields(records, keep_empty_files=True).select(
        "path", row_no, *casts
    )


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and import it into another store."""
    export_path = f"{scratch_folder(spark, 'export')}/ledger"
    store = create_empty_store(spark)
    write_ledger(Tables(spark, data_dir).seen, export_path)
    store.ledger.absorb(scan_ledger(spark, export_path))
    return store.ledger.entries().select("job_url")


def ledger_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the existing ledger and return its URLs, including duplicates."""
    return scan_ledger(spark, Tables(spark, data_dir).path("seen_jobs"), "parquet")


def result_urls_as_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the URLs of all results as a Parquet ledger, and read it back."""
    export_path = f"{scratch_folder(spark, 'export')}/ledger"
    write_ledger(Tables(spark, data_dir).results, export_path, "parquet")
    return scan_ledger(spark, export_path, "parquet")


def largest_raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid raw file with the most records."""
    files = Tables(spark, data_dir).files

    def read_largest_file() -> DataFrame:
        valid = csv_records.inspect_files(files.filter(matches(RAW_FILES))).filter(
            "status = 'ok'"
        )
        record_counts = valid.select("path", F.size("records").alias("n_records"))
        largest = record_counts.orderBy(F.desc("n_records"), "path").first()
        if largest is None:
            raise MissingInputError("no raw file is usable")
        return csv_records.scan_batch(files, largest.path)

    return _read_or_empty(spark, read_largest_file, BATCH_COLUMNS)


def latest_raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recently modified raw file."""
    files = Tables(spark, data_dir).files
    return _read_or_empty(spark, lambda: csv_records.latest_batch(files), BATCH_COLUMNS)


def skipped_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files that a scan skips entirely, with the reason for each."""
    _, skipped = csv_records.skip_bad_files(Tables(spark, data_dir).files)
    return skipped


def _build_raw_url_index(tables: Tables) -> DataFrame:
    return materialize(csv_records.url_index(tables.files, RAW_FILES), "urls")


def _read_or_empty(
    spark: SparkSession, read_fn: Callable[[], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Select `columns` from a single-file job. On `InputError`, log it and return no rows."""
    empty_df = create_empty_df(spark, ", ".join(f"{name} string" for name in columns))
    try:
        df = read_fn()
    except InputError as error:
        log.error("%s", error)
        return empty_df
    return union_by_name(
        empty_df, df.select(*(name for name in columns if name in df.columns))
    )
