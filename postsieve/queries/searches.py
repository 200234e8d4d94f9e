"""Queries that search the feed and measure search effectiveness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import (
    BATCH_COLUMNS,
    POSTING_COLUMNS,
    SEARCH_COLUMNS,
    TRACKED_COLUMNS,
)
from postsieve.functions.dates import DAILY_HOURS, WEEKLY_HOURS, lookback_start_date
from postsieve.operators import search
from postsieve.operators.saved_searches import collect_saved
from postsieve.queries.common import AS_OF
from postsieve.reports import searches, titles
from postsieve.sources.tables import Tables


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered title and location combinations that a run searches."""
    tables = Tables(spark, data_dir)
    return search.search_grid(tables.titles, tables.locations)


def recent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past week's postings on searched job boards, flagging those from the past day."""
    tables = Tables(spark, data_dir)
    site_postings = search.filter_sites(tables.feed, tables.sites)
    recent = search.filter_recent(site_postings, AS_OF, WEEKLY_HOURS)
    within_24h = (
        F.col("date_posted") >= lookback_start_date(AS_OF, DAILY_HOURS)
    ).alias("within_24h")
    return search.posting_details(recent).select(
        "posting_id", *POSTING_COLUMNS, within_24h
    )


def capped_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's newest postings from the past week, ranked but not cleaned."""
    tables = Tables(spark, data_dir)
    posting_cols = (
        "posting_id",
        "site",
        "job_url",
        "title",
        "company",
        "location",
        "date_posted",
    )
    hits = search.capped_hits(tables.feed, tables.spec, AS_OF, WEEKLY_HOURS)
    return hits.select(
        "title_pos", "location_pos", "hit_rank", *SEARCH_COLUMNS, *posting_cols
    )


def saved_search_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned batch per user from their titles, locations, sites, limit and lookback."""
    tables = Tables(spark, data_dir)
    return collect_saved(tables.feed, tables.saved_searches, [AS_OF]).select(
        "spec_id", "posting_id", "site", "job_url", *TRACKED_COLUMNS, *SEARCH_COLUMNS
    )


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts and status per run and search, including empty and failed searches."""
    tables = Tables(spark, data_dir)
    grid = search.distinct_searches(tables.titles, tables.locations)
    return searches.search_yield(grid, tables.runs, tables.results, tables.errors)


def failed_search_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each failed search's next successful run and the first to cover its lookback window."""
    tables = Tables(spark, data_dir)
    return searches.failed_search_recovery(tables.errors, tables.runs)


def search_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group search errors by run and cause to distinguish outages from rate limits or blocking."""
    return searches.error_causes(Tables(spark, data_dir).errors)


def cap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings lost by each search in a weekly run that exceeds its result limit."""
    tables = Tables(spark, data_dir)
    return searches.cap_losses(tables.feed, tables.spec, AS_OF, WEEKLY_HOURS)


def search_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's distinct URLs, URLs found by no other search, and new postings."""
    tables = Tables(spark, data_dir)
    return searches.search_contribution(tables.results, tables.seen)


def title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute URL overlap and Jaccard similarity between pairs of search titles."""
    return titles.title_overlap(Tables(spark, data_dir).results)


def greedy_title_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select search titles that cover every URL found in each location, using greedy set cover."""
    return titles.greedy_title_cover(Tables(spark, data_dir).results)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each posting in the feed was reported, with the reason if it was not."""
    tables = Tables(spark, data_dir)
    return searches.feed_coverage(tables.feed, tables.results, tables.seen, tables.spec)


def unsearched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common titles that match no search, per search location."""
    tables = Tables(spark, data_dir)
    return searches.unsearched_titles(tables.feed, tables.spec)


def feed_on_searched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the searched job boards."""
    tables = Tables(spark, data_dir)
    return search.filter_sites(tables.feed, tables.sites)


def feed_of_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the daily lookback window, across all job boards."""
    return search.filter_recent(Tables(spark, data_dir).feed, AS_OF, DAILY_HOURS)


def tagged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full posting record per matching search, tagged with the search terms."""
    tables = Tables(spark, data_dir)
    return search.search_match(tables.feed, tables.spec).select(
        "posting_id", *BATCH_COLUMNS
    )


def all_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings that match each search, regardless of job board or age."""
    tables = Tables(spark, data_dir)
    return search.search_match(tables.feed, tables.spec).select(
        "title_pos",
        "location_pos",
        *SEARCH_COLUMNS,
        "posting_id",
        "job_url",
        "date_posted"
    )


def newest_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank `all_search_hits` by recency and apply the result limit to each search."""
    return search.cap_per_search(all_search_hits(spark, data_dir))


def weekly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly run's cleaned batch without storing it or filtering against the ledger."""
    tables = Tables(spark, data_dir)
    batch = search.collect_batch(tables.feed, tables.spec, AS_OF, WEEKLY_HOURS)
    return batch.select("posting_id", *BATCH_COLUMNS)
