"""Queries for new postings per run and the URL sets used to deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import RESULT_COLUMNS
from postsieve.operators import novelty
from postsieve.operators.cleaning import clean_runs, sort_newest
from postsieve.reports import market, runs, views
from postsieve.sources.tables import Tables


def new_in_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously unseen postings from the latest run, newest first."""
    tables = Tables(spark, data_dir)
    latest_run_id = tables.results.agg(F.max("run_id")).scalar()
    return sort_newest(_new(tables).filter(F.col("run_id") == latest_run_id)).select(
        *RESULT_COLUMNS
    )


def unseen_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw search results whose URL is not in the existing ledger."""
    tables = Tables(spark, data_dir)
    return novelty.unseen(tables.results, tables.seen, spread_by=["seq"]).select(
        *RESULT_COLUMNS
    )


def already_seen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the already-seen postings each run filtered out and where they were first seen."""
    tables = Tables(spark, data_dir)
    return runs.already_seen(clean_runs(tables.results), tables.seen).select(
        "seq",
        "run_id",
        "job_url",
        "title",
        "company",
        "date_posted",
        "seen_in",
        "first_run_id",
    )


def novelty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, seen and new rows per run, with the ledger size before and after."""
    tables = Tables(spark, data_dir)
    all_runs = tables.runs.select("run_id").union(tables.results.select("run_id"))
    return runs.novelty_summary(clean_runs(tables.results), tables.seen, all_runs)


def newest_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new postings from all runs with a global row number, newest first."""
    return views.numbered_listing(_new(Tables(spark, data_dir)))


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from posting date to report date for each job board."""
    tables = Tables(spark, data_dir)
    return runs.discovery_lag(_new(tables), tables.runs)


def catch_up_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new postings each weekly run finds beyond those from the daily runs."""
    tables = Tables(spark, data_dir)
    return runs.catch_up_gain(_new(tables), tables.runs)


def new_postings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up new posting and company counts by search location, job board and job type."""
    return market.postings_rollup(_new(Tables(spark, data_dir)))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five companies with the most new postings in each search location."""
    return market.top_hiring_companies(_new(Tables(spark, data_dir)))


def posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new postings per search location, with rolling 7-day and prior-week totals."""
    return market.posting_trend(_new(Tables(spark, data_dir)))


def result_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null URLs in the search results, including duplicates."""
    return novelty.non_null_keys(Tables(spark, data_dir).results)


def distinct_result_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null URLs in the search results."""
    return novelty.distinct_keys(Tables(spark, data_dir).results)


def ledger_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing ledger merged with all result URLs, including those of undated rows."""
    tables = Tables(spark, data_dir)
    return novelty.merge_ledger(tables.results, tables.seen)


def ledger_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing ledger merged with only the URLs that the runs reported."""
    tables = Tables(spark, data_dir)
    return novelty.advance_ledger(tables.seen, _new(tables))


def _new(tables: Tables) -> DataFrame:
    return novelty.new_postings(tables.results, tables.seen)
