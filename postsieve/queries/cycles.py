"""End-to-end runs that write batches, reports and the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import (
    BATCH_COLUMNS,
    POSTING_COLUMNS,
    RESULT_COLUMNS,
    SEARCH_COLUMNS,
)
from postsieve.functions.dates import DAILY_HOURS, LOOKBACK_HOURS, WEEKLY_HOURS
from postsieve.operators.cleaning import clean_batch, clean_runs
from postsieve.operators.novelty import new_postings
from postsieve.plans import cycle, feed_ledger, subscriptions
from postsieve.plans.current_postings import CurrentPostings
from postsieve.plans.rebuild import History, absorb_history, record_runs
from postsieve.plans.retry import retry_searches
from postsieve.queries.common import AS_OF, create_empty_store, create_seeded_store
from postsieve.scratch import scratch_folder
from postsieve.sources.daily_feed import DailyFeed
from postsieve.sources.tables import Tables


def run_cycle_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger, search the last 24 hours, report new postings and mark them as seen."""
    return _run_cycle(Tables(spark, data_dir), cycle.Run(1, AS_OF, DAILY_HOURS))


def run_cycle_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger, search the last 7 days, report new postings and mark them as seen."""
    return _run_cycle(Tables(spark, data_dir), cycle.Run(1, AS_OF, WEEKLY_HOURS))


def weekly_after_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily then a weekly cycle on one store. The weekly run skips URLs already reported."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark)
    daily, weekly = (
        cycle.Run(n, AS_OF, hours) for n, hours in enumerate(LOOKBACK_HOURS, start=1)
    )
    cycle.run_cycle(
        store, tables.feed, tables.spec, daily, History(tables.files, tables.seen)
    )
    cycle.run_cycle(store, tables.feed, tables.spec, weekly)
    return store.reports.read().select("run_id", "posting_id", *BATCH_COLUMNS)


def collect_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded run's searches on the feed, and store the cleaned, labelled batches."""
    tables = Tables(spark, data_dir)
    batches = cycle.collect_all(
        create_empty_store(spark), tables.feed, tables.spec, tables.runs
    )
    return batches.rows.select("run_id", "batch_label", "posting_id", *BATCH_COLUMNS)


def run_cycle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cycle on the feed for every recorded run, and return the run records."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables)
    cycle.emit_new(
        store, cycle.collect_all(store, tables.feed, tables.spec, tables.runs)
    )
    return store.run_records().drop("hours_old")


def retry_failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed searches against the feed, and flag previously unseen postings as recovered."""
    tables = Tables(spark, data_dir)
    store = create_empty_store(spark)
    collected_urls = clean_runs(tables.results).select("job_url")
    store.ledger.absorb(tables.seen.unionByName(collected_urls))
    report = retry_searches(
        store, tables.feed, tables.sites, tables.errors, tables.runs, run_id=1
    )
    recovered = report.rows.select("posting_id", F.lit(True).alias("recovered"))
    flagged = (
        store.batches.read()
        .join(recovered, "posting_id", "left")
        .fillna({"recovered": False})
    )
    failed_run_id = F.col("failed_run_id").alias("run_id")
    return flagged.select(
        failed_run_id, *SEARCH_COLUMNS, "posting_id", *POSTING_COLUMNS, "recovered"
    )


def clean_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw search results and store them as labelled batches."""
    tables = Tables(spark, data_dir)
    batches = cycle.store_results(
        create_empty_store(spark), tables.results, tables.runs
    )
    return batches.rows.select(*RESULT_COLUMNS, "batch_label")


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all results into an empty store as one initial batch, so every posting is new."""
    store = create_empty_store(spark)
    absorb_history(store)
    batch = clean_batch(Tables(spark, data_dir).results).withColumnRenamed(
        "run_id", "found_in_run"
    )
    write_result = store.write_raw_batch(
        batch.withColumn("run_id", F.lit(1).cast("long")), [1]
    )
    new_rows = cycle.emit_new(store, write_result).rows
    return new_rows.withColumn("run_id", F.col("found_in_run")).select(*RESULT_COLUMNS)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all recorded runs against a cumulative ledger, and return each run's new rows."""
    tables = Tables(spark, data_dir)
    return cycle.backfill(create_seeded_store(tables), tables.results).rows.select(
        *RESULT_COLUMNS
    )


def advance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger after all recorded runs, with the run that added each URL."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables)
    record_runs(
        store, clean_runs(tables.results), cycle.collect_run_ids(tables.results)
    )
    return store.ledger.entries()


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after one append per feed day, with periodic and final compaction."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables)
    feed_ledger.remember_feed(store, tables.feed)
    store.ledger.compact()
    return feed_ledger.read_first_seen_days(store)


def cycle_on_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the feed by day and run a daily cycle on only the recent and undated partitions."""
    tables = Tables(spark, data_dir)
    feed = DailyFeed(spark, scratch_folder(spark, "feed"))
    feed.add(tables.feed)
    run = cycle.Run(1, AS_OF, DAILY_HOURS)
    report = cycle.run_cycle(
        create_seeded_store(tables), feed.recent(AS_OF, run.hours), tables.spec, run
    )
    return report.rows.select("posting_id", *BATCH_COLUMNS)


def upsert_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier runs, upsert the last run, and return the latest version of each posting."""
    results = Tables(spark, data_dir).results
    table = CurrentPostings(spark, scratch_folder(spark, "postings"))
    batches = clean_runs(results).select("run_id", *POSTING_COLUMNS)
    run_ids = cycle.collect_run_ids(results)
    table.merge(batches, run_ids[:-1])
    table.merge(batches, run_ids[-1:])
    return table.read().select(
        *POSTING_COLUMNS, "first_run_id", "last_run_id", "n_runs"
    )


def saved_search_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily cycles for every user, reporting each URL at most once per user."""
    tables = Tables(spark, data_dir)
    store = subscriptions.open_user_store(spark, scratch_folder(spark, "users"))
    run_times = [AS_OF - timedelta(days=days) for days in (2, 1, 0)]
    report = subscriptions.run_saved_searches(
        store, tables.feed, tables.saved_searches, run_times
    )
    return report.rows.select(
        "spec_id",
        "as_of",
        "posting_id",
        "job_url",
        "title",
        "company",
        "location",
        "date_posted",
    )


def stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned batches partitioned by run, and read them back."""
    results = Tables(spark, data_dir).results
    write_result = create_empty_store(spark).write_raw_batch(
        clean_runs(results), cycle.collect_run_ids(results)
    )
    return write_result.rows.select(*RESULT_COLUMNS)


def stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new rows partitioned by run and read them back, without storing batches or a ledger."""
    tables = Tables(spark, data_dir)
    new_rows = new_postings(tables.results, tables.seen)
    write_result = create_empty_store(spark).write_new_batch(
        new_rows, cycle.collect_run_ids(tables.results)
    )
    return write_result.rows.select(*RESULT_COLUMNS)


def filter_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all batches but filter only the latest. Unreported batches do not count as seen."""
    tables = Tables(spark, data_dir)
    store = create_seeded_store(tables)
    store.write_raw_batch(
        clean_runs(tables.results), cycle.collect_run_ids(tables.results) or [0]
    )
    return cycle.emit_new(store).rows.select(*RESULT_COLUMNS)


def _run_cycle(tables: Tables, run: cycle.Run) -> DataFrame:
    history = History(tables.files, tables.seen)
    report = cycle.run_cycle(
        create_empty_store(tables.spark), tables.feed, tables.spec, run, history
    )
    return report.rows.select("posting_id", *BATCH_COLUMNS)
