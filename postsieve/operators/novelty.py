"""Detect new postings using a ledger of previously seen keys.

A ledger is a set of keys, by default exact URLs. Null keys are never recorded, so a row without a
URL is always treated as new.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.cleaning import clean_runs
from postsieve.operators.joins import join_on, salted_join

URL_KEY = ("job_url",)


def non_null_keys(df: DataFrame, key: Sequence[str] = URL_KEY) -> DataFrame:
    """Return all non-null keys, including duplicates."""
    return df.select(*key).filter(~_has_null_key(key))


def distinct_keys(df: DataFrame, key: Sequence[str] = URL_KEY) -> DataFrame:
    """Return the distinct non-null keys."""
    return non_null_keys(df, key).distinct()


def merge_ledger(
    history: DataFrame, ledger: DataFrame, key: Sequence[str] = URL_KEY
) -> DataFrame:
    """Return the distinct keys of both inputs, including ledger keys whose batch was deleted."""
    return distinct_keys(history.select(*key).unionByName(ledger.select(*key)), key)


def advance_ledger(
    ledger: DataFrame, new_rows: DataFrame, key: Sequence[str] = URL_KEY
) -> DataFrame:
    """Return the ledger updated with the keys of the newly reported rows."""
    return merge_ledger(new_rows, ledger, key)


def unseen(
    df: DataFrame,
    ledger: DataFrame,
    key: Sequence[str] = URL_KEY,
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose key is null or missing from the ledger, without deduplicating.

    Uncleaned input may have skewed keys. To salt the join, set `spread_by` to columns that
    distinguish rows with the same key.
    """
    seen_keys = distinct_keys(ledger, key)
    if spread_by:
        return salted_join(df, seen_keys, key, "left_anti", spread_by=spread_by)
    return join_on(df, seen_keys, key, "left_anti")


def unseen_by_other_runs(
    batches: DataFrame, entries: DataFrame, key: Sequence[str] = URL_KEY
) -> DataFrame:
    """Like `unseen`, but also keep rows whose `run_id` is their ledger entry's `first_run_id`."""
    same_key = [F.col(f"rows.{name}") == F.col(f"seen.{name}") for name in key]
    other_run = ~F.col("seen.first_run_id").eqNullSafe(F.col("rows.run_id"))
    return batches.alias("rows").join(
        entries.alias("seen"), [*same_key, other_run], "left_anti"
    )


def keep_first_occurrences(
    batches: DataFrame, key: Sequence[str] = URL_KEY
) -> DataFrame:
    """Keep rows of cleaned batches whose key is null or does not occur with a lower `run_id`."""
    annotated = batches.withColumn("_first_run", _first_run_id(key))
    return annotated.filter(
        _has_null_key(key) | (F.col("run_id") == F.col("_first_run"))
    ).drop("_first_run")


def keep_first_file_occurrences(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep records whose URL is null or appears in neither the ledger nor an earlier file.

    Files are ordered by `modified_at`, then `path`. Duplicates within a URL's first file are kept.
    """
    first_file = F.min(F.struct("modified_at", "path"))["path"].alias("path")
    new_urls = unseen(
        records.groupBy("job_url").agg(first_file, F.lit(True).alias("_first")), ledger
    )
    flagged = salted_join(
        records, new_urls, ["job_url", "path"], "left", spread_by=["record_no"]
    )
    return flagged.filter(_has_null_key(URL_KEY) | F.col("_first")).drop("_first")


def new_postings(
    results: DataFrame, ledger: DataFrame, key: str = "job_url"
) -> DataFrame:
    """Return each run's new postings, as if the runs were cleaned and filtered sequentially.

    No loop is needed: a key missing from the initial ledger is new in the first batch that has it.
    """
    return keep_first_occurrences(
        unseen(clean_runs(results, key), ledger, [key]), [key]
    )


def mark_novelty(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `is_new` flag to cleaned batches, along with the columns that explain it.

    `in_ledger` indicates whether the URL is in the initial ledger, and `first_run_id` is the first
    run whose batch contains it.
    """
    seen_keys = distinct_keys(ledger).withColumn("in_ledger", F.lit(True))
    flagged = join_on(batches, seen_keys, URL_KEY, "left").withColumns(
        {
            "in_ledger": F.col("in_ledger").isNotNull(),
            "first_run_id": _first_run_id(URL_KEY),
        }
    )
    is_first = ~F.col("in_ledger") & (F.col("run_id") == F.col("first_run_id"))
    return flagged.withColumn("is_new", _has_null_key(URL_KEY) | is_first)


def _first_run_id(key: Sequence[str]) -> Column:
    """Return the minimum `run_id` per key.

    Keys are unique within a cleaned batch, so each window partition has at most one row per run.
    """
    return F.min("run_id").over(Window.partitionBy(*key))


def _has_null_key(key: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in key))
