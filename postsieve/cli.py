"""Command-line interface with one subcommand per job."""

import argparse
import logging
import pkgutil
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postsieve.columns import SEARCH_COLUMNS, VIEW_COLUMNS
from postsieve.errors import (
    ConcurrentWriteError,
    InputError,
    MissingInputError,
    InvalidFileError,
)
from postsieve.functions.dates import DAILY_HOURS, LOOKBACK_HOURS, WEEKLY_HOURS
from postsieve.operators.cleaning import sort_newest
from postsieve.operators.search import SearchSpec
from postsieve.plans import audit_trail, cycle, feed_ledger, files, in_place, summaries
from postsieve.plans.publish import publish_runs
from postsieve.plans.rebuild import History, rebuild_ledger, sync_raw_files
from postsieve.plans.retry import retry_searches
from postsieve.queries.catalogue import all_queries
from postsieve.reports.views import preview_top, view_columns
from postsieve.session import build_session
from postsieve.sources.boards import BoardClient
from postsieve.sources.csv_folder import DataFolder, read_files, read_folder
from postsieve.sources.csv_records import scan_batch
from postsieve.sources.daily_feed import DailyFeed
from postsieve.sources.ledger_export import scan_ledger, write_ledger
from postsieve.sources.ledger_file import LedgerFile
from postsieve.sources.store import Store
from postsieve.streaming.cycles import watch_folder
from postsieve.streaming.deliveries import Schedule

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("postsieve").setLevel(logging.INFO)
    try:
        options.job(build_session(), options)
    except (InputError, ConcurrentWriteError, AnalysisException) as error:
        print(f"postsieve: {error}", file=sys.stderr)
        return 1
    return 0


def run_cycle(spark: SparkSession, options: Options) -> None:
    """Rebuild the ledger, run searches, store the batch, then report and record new postings."""
    store = Store(spark, options.store)
    with store.lease.held():
        source, spec, run = _prepare_search(store, options)
        report = cycle.run_cycle(
            store, source, spec, run, _open_history(spark, options.data)
        )
    _print_collection_summary(store, run.run_id)
    preview_top(report.rows).show(truncate=False)
    if options.to:
        publish_runs(store, options.to, [run.run_id])
    print(f"run {run.run_id}: {report}")


def collect(spark: SparkSession, options: Options) -> None:
    """Run searches and store the cleaned batch without filtering it against the ledger."""
    store = Store(spark, options.store)
    with store.lease.held():
        source, spec, run = _prepare_search(store, options)
        batch = cycle.collect(store, source, spec, run)
    _print_collection_summary(store, run.run_id)
    preview_top(batch.rows).show(truncate=False)
    print(f"run {run.run_id}: stored {batch.n_rows} rows")


def clean(spark: SparkSession, options: Options) -> None:
    """Clean recorded search results, store them as batches and quarantine the rejected rows."""
    store = Store(spark, options.store)
    results_df = spark.read.parquet(options.results)
    stored = cycle.store_results(store, results_df, spark.read.parquet(options.runs))
    quarantined = audit_trail.quarantine_removed(store, results_df)
    print(
        f"stored {stored.n_rows} rows, and put {quarantined.n_rows} in {store.quarantine.path}"
    )


def retry(spark: SparkSession, options: Options) -> None:
    """Retry failed searches against a feed, then report and record postings missed by all runs."""
    store = Store(spark, options.store)
    spec = _load_search_spec(spark, options.searches)
    errors_df = (
        spark.read.parquet(options.errors)
        if options.errors
        else store.search_errors.read()
    )
    runs_df = spark.read.parquet(options.runs) if options.runs else store.run_records()
    feed_df = spark.read.parquet(options.feed)
    max_results = spec.results_per_search
    with store.lease.held():
        run_id = _resolve_run_id(store, options)
        report = retry_searches(
            store, feed_df, spec.sites, errors_df, runs_df, run_id, max_results
        )
    print(f"run {run_id}: {report}")


def log(spark: SparkSession, options: Options) -> None:
    """Show each run's timestamp, labels and counts."""
    _print_rows(Store(spark, options.store).run_records().orderBy("run_id"))


def seen(spark: SparkSession, options: Options) -> None:
    """Create the ledger, or merge a data folder's new and changed raw files into it."""
    if options.data:
        rebuild = in_place.rebuild_folder(
            DataFolder(spark, options.data), _open_optional_store(spark, options)
        )
    else:
        rebuild = rebuild_ledger(_open_optional_store(spark, options))
    is_total = rebuild.breakdown.kind != "file"
    _print_rows(
        rebuild.breakdown.orderBy(is_total, "source").select(
            "source", "n_urls", "n_files"
        )
    )


def sync(spark: SparkSession, options: Options) -> None:
    """Sync a store's ledger with a raw folder and show the changed files."""
    store = Store(spark, options.store)
    changes_df = sync_raw_files(store, DataFolder(spark, options.data)).per_file()
    summary_df = changes_df.select("path", "change", "status", "n_urls", "n_added")
    _print_rows(summary_df.filter("change != 'unchanged'").orderBy("path"))
    print(f"the ledger has {store.ledger.size()} URLs")


def filter_new(spark: SparkSession, options: Options) -> None:
    """Report unseen rows from the latest stored batch or from CSV files, and update the ledger."""
    store = _open_optional_store(spark, options)
    paths = options.paths
    run_id = options.run_id
    if options.data:
        folder = DataFolder(spark, options.data)
        as_of = options.as_of or datetime.now()
        report = in_place.filter_folder(
            folder, as_of, None if options.all else paths, store, run_id
        )
    elif options.all:
        raise MissingInputError("name the folder of these files with --data")
    elif paths[1:]:
        report = files.filter_files(store, read_files(spark, paths), paths, run_id)
    elif paths:
        report = files.filter_batch(
            store, scan_batch(read_files(spark, paths), *paths), run_id
        )
    else:
        report = cycle.emit_new(
            store, None if run_id is None else store.batches.stored([run_id])
        )
    print(report)


def resume(spark: SparkSession, options: Options) -> None:
    """Resume runs that were interrupted between writes."""
    print(cycle.resume(Store(spark, options.store)) or "no run is unfinished")


def watch(spark: SparkSession, options: Options) -> None:
    """Filter raw CSV files as they arrive. This command must be the store's only writer."""
    schedule = Schedule(f"{options.store}/checkpoint", options.every)
    watch_folder(options.data, Store(spark, options.store), schedule).awaitTermination()


def view(spark: SparkSession, options: Options) -> None:
    """Show location, URL, company and title from a stored report or a CSV report."""
    if options.data:
        view_df = in_place.view_folder(DataFolder(spark, options.data), options.name)
    elif options.name:
        file_df = read_files(spark, [options.name])
        view_df = view_columns(scan_batch(file_df, options.name, required=VIEW_COLUMNS))
    elif not options.store:
        raise MissingInputError("name a file, a --data folder or a --store")
    else:
        _, report_df = _read_stored_report(Store(spark, options.store), options.run_id)
        view_df = view_columns(sort_newest(report_df))
    _print_rows(view_df if options.rows is None else view_df.limit(options.rows))


def publish(spark: SparkSession, options: Options) -> None:
    """Write stored batches, reports and the ledger to a data folder as labelled CSV files."""
    run_ids = None if options.run_id is None else [options.run_id]
    publish_runs(Store(spark, options.store), options.to, run_ids)


def versions(spark: SparkSession, options: Options) -> None:
    """Store the change history of every posting in a feed."""
    store = Store(spark, options.store)
    history = audit_trail.store_versions(store, spark.read.parquet(options.feed))
    print(f"wrote {history.n_rows} versions to {store.versions.folder(*history.ids)}")


def summarise(spark: SparkSession, options: Options) -> None:
    """Store sketches of the ledger (or of runs, with --results) and show ledger growth."""
    store = Store(spark, options.store)
    if not options.results or not store.ledger_sketches.ids():
        store.ledger.require()
        summaries.summarise_ledger(store, store.ledger.entries())
    if options.results:
        summaries.summarise_runs(store, spark.read.parquet(options.results))
    _print_rows(summaries.ledger_growth(store).orderBy("run_id"))


def screen(spark: SparkSession, options: Options) -> None:
    """Write the result URLs that the ledger's stored Bloom filter marks as definitely unseen."""
    results_df = spark.read.parquet(options.results)
    summaries.screen_unseen(Store(spark, options.store), results_df).write.parquet(
        options.to
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export a stored report as CSV, newest postings first."""
    run_id, report_df = _read_stored_report(Store(spark, options.store), options.run_id)
    print(
        f"wrote {files.export_csv(report_df, [run_id], options.to).n_rows} rows of run {run_id}"
    )


def store_feed(spark: SparkSession, options: Options) -> None:
    """Add a feed's postings to a copy partitioned by day, so runs read only the days they need."""
    feed = DailyFeed(spark, options.to)
    feed.add(spark.read.parquet(options.feed))
    print(f"{options.to} has {len(feed.days() - {None})} days")


def remember_feed(spark: SparkSession, options: Options) -> None:
    """Add every URL in a feed to the ledger, under the date it was first listed."""
    store = Store(spark, options.store)
    feed_ledger.remember_feed(store, spark.read.parquet(options.feed))
    print(f"the ledger has {store.ledger.size()} URLs")


def compact_ledger(spark: SparkSession, options: Options) -> None:
    """Compact the ledger now and list the superseded folders."""
    ledger = Store(spark, options.store).ledger
    for folder in ledger.compact(options.buckets):
        print(f"superseded: {folder}")
    print(
        f"the ledger has {ledger.size()} URLs in {len(ledger.layout().segments)} segments"
    )


def export_ledger(spark: SparkSession, options: Options) -> None:
    """Export the ledger as single-column CSV."""
    ledger = Store(spark, options.store).ledger
    ledger.require()
    write_ledger(ledger.entries(), options.to)


def import_ledger(spark: SparkSession, options: Options) -> None:
    """Merge the URLs from a CSV ledger into the stored ledger."""
    added = Store(spark, options.store).ledger.absorb(scan_ledger(spark, options.path))
    print(f"added {added.n_rows} URLs")


def import_history(spark: SparkSession, options: Options) -> None:
    """Load all raw CSV files into one typed Parquet table."""
    history_df = files.import_history(read_folder(spark, options.data), options.to)
    print(f"loaded {history_df.count()} records")


def audit(spark: SparkSession, options: Options) -> None:
    """Validate every file in a data folder and list those that the jobs would skip."""
    audit_df = files.audit_folder(read_folder(spark, options.data), options.to)
    audit_df.groupBy("status").count().orderBy("status").show()


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of input tables, and print or write the result."""
    result_df = all_queries()[options.name](spark, options.tables)
    if options.to:
        result_df.write.parquet(options.to)
    else:
        result_df.show()


def _open_optional_store(spark: SparkSession, options: Options) -> Store | None:
    """Return the store, or None if only a data folder was given. At least one is required."""
    if not options.store and not options.data:
        raise MissingInputError("name a --store, a --data folder or both")
    return Store(spark, options.store) if options.store else None


def _prepare_search(
    store: Store, options: Options
) -> tuple[DataFrame | BoardClient, SearchSpec, cycle.Run]:
    spark = store.spark
    run = cycle.Run(
        _resolve_run_id(store, options), options.as_of or datetime.now(), options.hours
    )
    if options.client:
        source = pkgutil.resolve_name(options.client)
    elif (daily_feed := DailyFeed(spark, options.feed)).days():
        source = daily_feed.recent(run.as_of, run.hours)
    else:
        source = spark.read.parquet(options.feed)
    return source, _load_search_spec(spark, options.searches), run


def _load_search_spec(spark: SparkSession, spec_path: Path) -> SearchSpec:
    try:
        return SearchSpec.from_lists(
            spark, **tomllib.loads(spec_path.read_text("utf-8"))
        )
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise InvalidFileError(f"cannot use {spec_path}: {error}") from error


def _resolve_run_id(store: Store, options: Options) -> int:
    return store.next_run_id() if options.run_id is None else options.run_id


def _print_rows(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time."""
    print(*df.columns, sep=" | ")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep=" | ")


def _print_collection_summary(store: Store, run_id: int) -> None:
    if run_id in store.search_counts.ids():
        counts_df = store.search_counts.read([run_id]).orderBy(
            "title_pos", "location_pos"
        )
        _print_rows(counts_df.select(*SEARCH_COLUMNS, "n_found"))
    run = store.runs.read([run_id]).first()
    removed_summary = f"{run.n_duplicates} duplicates, {run.n_undated} undated"
    print(f"found {run.n_found} rows; removed {removed_summary}")


def _open_history(spark: SparkSession, data_dir: str | None) -> History:
    if data_dir is None:
        return History()
    return History(
        DataFolder(spark, data_dir), LedgerFile(spark, data_dir, strict=False)
    )


def _read_stored_report(store: Store, run_id: int | None) -> tuple[int, DataFrame]:
    tables = {
        n: table for table in (store.file_reports, store.reports) for n in table.ids()
    }
    run_id = max(tables, default=None) if run_id is None else run_id
    if run_id not in tables:
        raise MissingInputError(f"there is no such report in {store.root}")
    return run_id, tables[run_id].read([run_id])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postsieve", description="Find new job postings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "--store": {"help": "the folder of stored batches, reports and the ledger"},
        "--data": {
            "help": "a folder of CSV files, with raw/, output/ and seen_jobs.csv"
        },
        "--tables": {"help": "a folder of input tables in Parquet"},
        "--feed": {"help": "a Parquet table of postings to search"},
        "--results": {
            "help": "a Parquet table of what the boards returned to each run"
        },
        "--errors": {
            "help": "a Parquet table of failed searches; by default the store's"
        },
        "--runs": {"help": "a Parquet table with each run's start and look-back"},
        "--searches": {"type": Path, "help": "a TOML file of searches"},
        "--as-of": {"type": datetime.fromisoformat, "help": "the time; now by default"},
        "--to": {"help": "the folder to write"},
        "--run-id": {
            "type": int,
            "help": "a particular run; naming a finished run repeats it",
        },
    }

    def add_command(
        name: str, job: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for flag in (*required.split(), *optional.split()):
            sub.add_argument(
                flag, required=flag in required.split(), **shared_options[flag]
            )
        return sub

    def add_search_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--searches", required=True, **shared_options["--searches"])
        sub.add_argument("--as-of", **shared_options["--as-of"])
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--feed", **shared_options["--feed"])
        source_group.add_argument("--client", help="a board client, as module:function")
        return sub

    for name, hours in (("24h", DAILY_HOURS), ("7d", WEEKLY_HOURS)):
        sub = add_search_options(
            add_command(name, run_cycle, "--store", "--data --run-id --to")
        )
        sub.set_defaults(hours=hours)
    sub = add_search_options(add_command("collect", collect, "--store", "--run-id"))
    sub.add_argument(
        "--hours", type=int, choices=LOOKBACK_HOURS, required=True, help="the look-back"
    )
    add_command("clean", clean, "--store --results --runs")
    add_command("retry", retry, "--store --searches --feed", "--errors --runs --run-id")
    add_command("log", log, "--store")
    add_command("seen", seen, "", "--store --data")
    add_command("sync", sync, "--store --data")
    sub = add_command("filter", filter_new, "", "--store --data --run-id --as-of")
    sub.add_argument(
        "paths", nargs="*", help="CSV files, within --data if that is given"
    )
    sub.add_argument(
        "--all", action="store_true", help="all raw files, from the oldest"
    )
    add_command("resume", resume, "--store")
    sub = add_command("watch", watch, "--store --data")
    sub.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    sub = add_command("view", view, "", "--run-id")
    report_source_group = sub.add_mutually_exclusive_group()
    for flag in ("--store", "--data"):
        report_source_group.add_argument(flag, **shared_options[flag])
    sub.add_argument(
        "name", nargs="?", help="a CSV report, within --data if that is given"
    )
    sub.add_argument("--rows", type=int, help="how many rows to print; all by default")
    add_command("publish", publish, "--store --to", "--run-id")
    add_command("versions", versions, "--store --feed")
    add_command("summarise", summarise, "--store", "--results")
    add_command("screen", screen, "--store --results --to")
    add_command("export", export, "--store --to", "--run-id")
    add_command("store-feed", store_feed, "--feed --to")
    add_command("remember-feed", remember_feed, "--store --feed")
    sub = add_command("compact-ledger", compact_ledger, "--store")
    sub.add_argument(
        "--buckets", type=int, help="rewrite all of it, into this many buckets"
    )
    add_command("export-ledger", export_ledger, "--store --to")
    add_command("import-ledger", import_ledger, "--store").add_argument(
        "path", help="a CSV ledger"
    )
    add_command("import-history", import_history, "--data --to")
    add_command("audit", audit, "--data --to")
    sub = add_command("query", query, "--tables", "--to")
    query_parsers = sub.add_subparsers(dest="name", required=True, metavar="name")
    for name, query_func in all_queries().items():
        query_parsers.add_parser(name, help=query_func.__doc__)
    return parser
