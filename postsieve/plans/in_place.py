"""Run the `filter`, `view` and `seen` jobs directly on a data folder, with no publish step.

The folder's `seen_jobs.csv` is the ledger, so a URL that is manually removed from it becomes new
again. If a store is also given, URLs in either ledger count as seen and new URLs are added to both.
The file is then read only if it was modified externally, and written only if it is missing URLs.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.columns import VIEW_COLUMNS
from postsieve.errors import MissingLedgerError
from postsieve.functions.dates import TIMESTAMP_FORMAT
from postsieve.operators.cleaning import newest_first_order
from postsieve.operators.unions import url_membership
from postsieve.plans.cycle import ReportResult
from postsieve.plans.files import filter_batch, filter_files, view_output
from postsieve.plans.rebuild import History, RebuildResult, rebuild_ledger
from postsieve.reports.files import build_breakdown_rows, source_totals
from postsieve.scratch import materialize, scratch_folder
from postsieve.sources.csv_folder import (
    LEDGER_FILE,
    OUTPUT_FILES,
    RAW_FILES,
    DataFolder,
    read_files,
    read_folder,
)
from postsieve.sources.csv_records import latest_batch, get_rejected_files, scan_batch
from postsieve.sources.lease import Lease
from postsieve.sources.ledger_export import write_ledger_file
from postsieve.sources.ledger_file import LedgerFile
from postsieve.sources.manifest import Manifest
from postsieve.sources.named_csv import write_named_files
from postsieve.sources.store import Store

log = logging.getLogger(__name__)

# Location of the manifest that tracks processed raw files when no store is used.
MANIFEST_FOLDER = "_manifest"


def filter_folder(
    folder: DataFolder,
    report_time: datetime,
    paths: Sequence[str] | None = (),
    store: Store | None = None,
    run_id: int | None = None,
) -> ReportResult:
    """Write the unseen records to `output/jobs_new_<at>.csv`, then add their URLs to the ledger.

    By default the latest raw file is filtered; else the named `paths`, or all raw files for None.
    The report of one file has all its columns, and is written even if it has no records. A report
    is never replaced: if its minute is taken, the next free one stamps it.

    Raises:
        InputError: there is no ledger, or it or a single file to filter is missing or unusable.
            Nothing has been written.
    """
    spark = folder.spark
    ledger_file = LedgerFile(folder.spark, folder.root)
    if not ledger_file.exists() and not (store and store.ledger.exists()):
        raise MissingLedgerError(
            f"{folder.root} has no {LEDGER_FILE}; run `seen` first"
        )
    store = store or Store(spark, scratch_folder(spark, "store"))
    with Lease(spark, folder.root).held(), store.lease.held():
        batch = (
            _read_single_file(folder, paths)
            if paths is not None and len(paths) < 2
            else None
        )
        with ledger_file.absorbing(store.ledger) as urls:
            if urls is not None:
                store.ledger.absorb(urls)
        if batch is None:
            report = filter_files(store, read_folder(spark, folder.root), paths, run_id)
        else:
            report = filter_batch(store, batch, run_id)
        rows = report.rows.withColumn("run_id", F.lit(0))
        file_names = {0: _next_report_name(folder, report_time)}
        output_dir = f"{folder.root}/output"
        write_named_files(
            rows,
            "run_id",
            file_names,
            output_dir,
            newest_first_order(rows),
            as_latest=True,
        )
        ledger_file.write_from(store.ledger)
    return report


def view_folder(
    folder: DataFolder, name: str | None = None, required: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Run `view_output` on a data folder, reading only the named report (default: the latest)."""
    if name is None:
        return view_output(folder.latest(OUTPUT_FILES), required=required)
    path = name if "/" in name else f"output/{name}"
    return view_output(read_files(folder.spark, [path], folder.root), path, required)


def rebuild_folder(folder: DataFolder, store: Store | None = None) -> RebuildResult:
    """Write `seen_jobs.csv` with the URLs that it had, if it exists, and those of all raw files.

    Only the raw files that are new or changed since the last time are read.

    Raises:
        UnusableFileError: the ledger is damaged. It is left as it is, since URLs would be lost.
    """
    ledger_file = LedgerFile(folder.spark, folder.root)
    with Lease(folder.spark, folder.root).held():
        if store:
            result = rebuild_ledger(store, History(folder, ledger_file))
            ledger_file.write_from(store.ledger)
            return result
        existing_urls = ledger_file.urls()
        manifest = Manifest(folder.spark, f"{folder.root}/{MANIFEST_FOLDER}")
        manifest.commit(manifest.scan(folder))
        urls = materialize(
            url_membership(in_raw=manifest.urls(), in_ledger=existing_urls), "urls"
        )
        write_ledger_file(urls, folder.root)
        files = manifest.files()
        if n_skipped := get_rejected_files(files).count():
            log.warning("skipped %d files; `audit` says why", n_skipped)
        return RebuildResult(
            get_rejected_files(files), build_breakdown_rows(files, source_totals(urls))
        )


def _read_single_file(folder: DataFolder, paths: Sequence[str]) -> DataFrame:
    if paths:
        return scan_batch(read_files(folder.spark, paths, folder.root), paths[0])
    return latest_batch(folder.latest(RAW_FILES))


def _next_report_name(folder: DataFolder, report_time: datetime) -> str:
    timestamps = (
        TIMESTAMP_FORMAT % (report_time + timedelta(minutes=n)).timetuple()[:5]
        for n in count()
    )
    paths = (OUTPUT_FILES.replace("*", timestamp) for timestamp in timestamps)
    available_paths = (
        path
        for path in paths
        if not filesystem.exists(folder.spark, f"{folder.root}/{path}")
    )
    return next(available_paths).rpartition("/")[2]
