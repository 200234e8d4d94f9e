"""Reports on the results collected from job boards in each run and the effects of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.dates import lookback_start_date
from postsieve.operators.cleaning import is_undated
from postsieve.operators.ranking import window_by
from postsieve.operators.settings import look_up
from postsieve.operators.unions import sum_by_key


def clean_stats(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Count input, duplicate, undated (after deduplication) and output rows per run."""
    per_url = results.groupBy("run_id", "job_url").agg(
        F.count("*").alias("n_rows"),
        F.min_by(is_undated(results), "seq").alias("undated"),
    )
    per_run = per_url.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_in"),
        F.sum(F.col("n_rows") - 1).alias("n_duplicates"),
        F.count_if("undated").alias("n_undated"),
        F.count_if(~F.col("undated")).alias("n_out"),
    )
    return sum_by_key(["run_id"], per_run, runs.select("run_id"))


def collection_totals(
    search_counts: DataFrame, first_rows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count found and removed rows per run, using per-search counts and each URL's first row."""
    searches = search_counts.select(
        "run_id",
        (F.col("n_found") == 0).cast("int").alias("n_empty_searches"),
        "n_found",
    )
    n_undated = is_undated(first_rows).cast("int").alias("n_undated")
    urls = first_rows.select("run_id", F.lit(1).alias("n_urls"), n_undated)
    totals = sum_by_key(["run_id"], searches, urls, runs.select("run_id"))
    return totals.withColumn("n_duplicates", F.col("n_found") - F.col("n_urls")).drop(
        "n_urls"
    )


def lost_dated_postings(results: DataFrame) -> DataFrame:
    """Return URLs dropped as undated even though a later duplicate in the same run had a date.

    `recovered_run_id` is the next run whose batch contains the URL, if any.
    """
    dated_seq = F.when(F.col("date_posted").isNotNull(), F.col("seq"))
    per_run = (
        results.filter(F.col("job_url").isNotNull())
        .groupBy("run_id", "job_url")
        .agg(
            F.min("seq").alias("undated_seq"),
            F.min(dated_seq).alias("dated_seq"),
            F.min_by("date_posted", dated_seq).alias("date_posted"),
        )
        .filter(F.col("dated_seq").isNotNull())
    )
    in_batch = F.col("dated_seq") == F.col("undated_seq")
    latest_first_window = window_by("job_url").orderBy(F.desc("run_id"))
    recovered_run_id = F.min(F.when(in_batch, F.col("run_id"))).over(
        latest_first_window
    )
    return per_run.withColumn("recovered_run_id", recovered_run_id).filter(~in_batch)


def site_data_quality(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Count null URLs and dates, out-of-window dates and search mismatches per run and site."""
    lookback_windows = runs.select(
        "run_id",
        lookback_start_date(F.col("started_at"), F.col("hours_old")).alias(
            "_first_day"
        ),
        F.col("started_at").cast("date").alias("_last_day"),
    )
    date_posted = F.col("date_posted")
    title_matches = F.lower("title").contains(F.lower("search_title"))
    location_matches = F.lower("location") == F.lower("search_location")
    return (
        look_up(results, lookback_windows, "run_id", "left", spread_by=["seq"])
        .groupBy("run_id", "site")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("job_url").isNull()).alias("n_no_url"),
            F.count_if(date_posted.isNull()).alias("n_undated"),
            F.count_if(date_posted > F.col("_last_day")).alias("n_future"),
            F.count_if(date_posted < F.col("_first_day")).alias("n_stale"),
            (F.count("*") - F.count_if(title_matches)).alias("n_off_title"),
            (F.count("*") - F.count_if(location_matches)).alias("n_off_location"),
        )
    )
