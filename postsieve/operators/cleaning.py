"""Clean search results into batches with one dated row per URL, sorted newest first."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.dates import lookback_label, run_label
from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import Order, first_per_group
from postsieve.operators.settings import look_up
from postsieve.operators.unions import union_by_name


def union_results(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union results from multiple sources by column name, skipping sources that are None.

    Adds `source_pos`, the source's index in `dfs`. Order by it first to prioritise earlier sources.
    """
    source_dfs = [
        df.withColumn("source_pos", F.lit(position))
        for position, df in enumerate(dfs)
        if df is not None
    ]
    if not source_dfs:
        raise ValueError("there are no results to combine")
    return union_by_name(*source_dfs)


def distinct_postings(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `posting_id`, dropping duplicates before and after the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("posting_id").orderBy("posting_id")
    )
    return (
        feed.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def dedup_keep_first(
    df: DataFrame, order_by: Order = ("seq",), key: Sequence[str] = ("job_url",)
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to `order_by`.

    `order_by` must not have ties. Keys are compared exactly, and nulls are treated as equal.
    """
    return first_per_group(df, key, order_by)


def is_undated(df: DataFrame) -> Column:
    """Return a predicate for a null `date_posted`, always false if the column is absent."""
    return (
        F.col("date_posted").isNull() if "date_posted" in df.columns else F.lit(False)
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null `date_posted`, keeping all rows if the column is absent."""
    return df.filter(~is_undated(df))


def clean_batch(
    results: DataFrame, order_by: Order = ("seq",), key: Sequence[str] = ("job_url",)
) -> DataFrame:
    """Keep the first row per key, then drop undated rows.

    The order of these steps matters: a URL whose first row is undated is dropped from the batch
    even if a later row has a date.
    """
    return drop_undated(dedup_keep_first(results, order_by, key))


def clean_runs(results: DataFrame, key: str = "job_url") -> DataFrame:
    """Apply `clean_batch` to each run in `results` in a single pass."""
    return clean_batch(results, ["seq"], ["run_id", key])


def newest_first_order(df: DataFrame) -> list[Column]:
    """Return the sort order for storing and displaying batches, empty without `date_posted`."""
    if "date_posted" not in df.columns:
        return []
    return [F.desc_nulls_last("date_posted"), F.asc_nulls_last("job_url")]


def sort_newest(df: DataFrame) -> DataFrame:
    """Sort by posting date, newest first, breaking ties by URL."""
    order_by = newest_first_order(df)
    return df.orderBy(*order_by) if order_by else df


def batch_label(
    df: DataFrame, kind: str | Column, run_time: datetime | Column
) -> DataFrame:
    """Add `batch_label` from the batch kind (`24h`, `168h` or `new`) and run time to the minute."""
    return df.withColumn("batch_label", run_label(kind, run_time))


def label_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the `batch_label` of each row's run, or null if the run is missing from `runs`."""
    labels = batch_label(runs, lookback_label(F.col("hours_old")), F.col("started_at"))
    return look_up(
        batches.drop("batch_label"),
        labels.select("run_id", "batch_label"),
        "run_id",
        "left",
        spread_by=["job_url"],
    )


def removed_rows(results: DataFrame) -> DataFrame:
    """Return the rows that `clean_runs` drops, with all their columns and a `reason`.

    For a `duplicate`, `first_seq` identifies the first row with the same run and URL. An `undated`
    row is itself the first, so its `first_seq` is null.
    """
    key = ["run_id", "job_url"]
    first_seqs = results.groupBy(*key).agg(F.min("seq").alias("first_seq"))
    joined = salted_join(
        results, first_seqs, key, "inner", spread_by=["seq"], null_safe=True
    )
    is_duplicate = F.col("seq") != F.col("first_seq")
    return joined.filter(is_duplicate | is_undated(results)).withColumns(
        {
            "reason": F.when(is_duplicate, "duplicate").otherwise("undated"),
            "first_seq": F.when(is_duplicate, F.col("first_seq")),
        }
    )
