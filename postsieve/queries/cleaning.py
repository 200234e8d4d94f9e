"""Queries for each step of cleaning search results, and for auditing the dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import POSTING_COLUMNS, SEARCH_COLUMNS
from postsieve.operators import cleaning
from postsieve.plans.audit_trail import quarantine_removed
from postsieve.queries.common import create_empty_store
from postsieve.reports import collection, views
from postsieve.sources.tables import Tables

_UNION_COLUMNS = (
    "seq",
    "run_id",
    *SEARCH_COLUMNS,
    "posting_id",
    "listed_at",
    *POSTING_COLUMNS,
)


def merge_posting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge search results and the feed into one cleaned batch, preferring results for each URL."""
    order_by = ["source_pos", "seq", "posting_id"]
    batch = cleaning.clean_batch(results_then_feed(spark, data_dir), order_by)
    source = F.get(F.lit(["search_results", "board_postings"]), "source_pos")
    return batch.select(source.alias("source"), *_UNION_COLUMNS)


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, duplicate, undated and output rows per run."""
    tables = Tables(spark, data_dir)
    return collection.clean_stats(tables.results, tables.runs)


def preview_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest postings in each run's batch."""
    return views.preview_runs(_load_cleaned_batches(spark, data_dir))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows dropped by cleaning to a quarantine table, and return them with drop reasons."""
    quarantine = quarantine_removed(
        create_empty_store(spark), Tables(spark, data_dir).results
    ).rows
    return quarantine.select(
        "seq", "run_id", "job_url", *SEARCH_COLUMNS, "reason", "first_seq"
    )


def lost_dated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that a run dropped only because their first row had no posting date."""
    return collection.lost_dated_postings(Tables(spark, data_dir).results)


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null URLs and dates, out-of-range dates and search mismatches per run and site."""
    tables = Tables(spark, data_dir)
    return collection.site_data_quality(tables.results, tables.runs)


def results_then_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the search results and the feed by column name."""
    tables = Tables(spark, data_dir)
    unioned = cleaning.union_results([tables.results, tables.feed])
    return unioned.select("source_pos", *_UNION_COLUMNS)


def first_row_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by run and URL, keeping the first row even if it has no posting date."""
    return cleaning.dedup_keep_first(
        Tables(spark, data_dir).results, key=["run_id", "job_url"]
    )


def dated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results that have a posting date, including duplicates."""
    return cleaning.drop_undated(Tables(spark, data_dir).results)


def batches_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all batches, sorted newest first."""
    return cleaning.sort_newest(_load_cleaned_batches(spark, data_dir))


def newest_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all results as a single batch and return the ten newest postings."""
    return views.preview_top(cleaning.clean_batch(Tables(spark, data_dir).results))


def batches_at_a_glance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the location, URL, company and title of every batch row."""
    return views.view_columns(_load_cleaned_batches(spark, data_dir))


def labelled_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batch row with its batch label."""
    labelled = cleaning.label_runs(
        _load_cleaned_batches(spark, data_dir), Tables(spark, data_dir).runs
    )
    return labelled.select("seq", "run_id", "job_url", "batch_label")


def _load_cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_runs(Tables(spark, data_dir).results)
