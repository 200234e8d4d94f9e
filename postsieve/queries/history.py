"""Queries that track changes to postings and their presence across runs."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import history
from postsieve.operators.cleaning import clean_runs
from postsieve.plans.audit_trail import store_versions
from postsieve.queries.common import create_empty_store
from postsieve.reports import runs
from postsieve.sources.tables import Tables


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store SCD Type 2 posting history, including edits and renewals the ledger does not track."""
    return store_versions(
        create_empty_store(spark), Tables(spark, data_dir).feed
    ).rows.drop("edition")


def run_to_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, retained, changed and removed postings per run.

    Each run is compared with the previous run that used the same lookback window.
    """
    tables = Tables(spark, data_dir)
    return runs.run_to_run_diff(clean_runs(tables.results), tables.runs)


def ledger_expiry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings that would be reported again for each candidate ledger TTL, in days."""
    tables = Tables(spark, data_dir)
    return runs.expiry_cost(clean_runs(tables.results), tables.runs)


def url_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of consecutive runs in which each URL appears (gaps and islands)."""
    return history.presence_intervals(Tables(spark, data_dir).results)
