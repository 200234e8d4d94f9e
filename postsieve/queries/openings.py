"""Queries that detect and deduplicate job openings listed under multiple URLs."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import openings
from postsieve.reports import market
from postsieve.sources.tables import Tables

_DISPLAY_COLUMNS = ("job_url", "title", "company", "location", "date_posted")


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that differ only in case, tracking parameters, fragments or trailing slashes."""
    tables = Tables(spark, data_dir)
    return openings.url_variant_groups(tables.results, tables.seen)


def unseen_by_canonical_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's new postings, deduplicated by canonical URL."""
    tables = Tables(spark, data_dir)
    new_postings = openings.new_by_canonical_url(tables.results, tables.seen)
    return new_postings.select("seq", "run_id", "canonical_url", *_DISPLAY_COLUMNS)


def unseen_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's new postings, also deduplicated by company, title and location."""
    tables = Tables(spark, data_dir)
    new_postings = openings.new_by_content(tables.results, tables.seen)
    return new_postings.select("seq", "run_id", "site", *_DISPLAY_COLUMNS)


def site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings shared by each pair of job boards and how often each lists them first."""
    return market.site_overlap(Tables(spark, data_dir).feed)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all URLs by job opening, across job boards and reposts."""
    return openings.duplicate_clusters(Tables(spark, data_dir).feed)


def unseen_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per opening, excluding openings with any URL in the ledger."""
    tables = Tables(spark, data_dir)
    unseen = openings.unseen_openings(tables.feed, tables.seen)
    return unseen.select("posting_id", "site", *_DISPLAY_COLUMNS, "n_urls")
