"""Reports on new postings per run and differences between runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.columns import TRACKED_COLUMNS
from postsieve.functions.dates import DAILY_HOURS, WEEKLY_HOURS, lookback_start_date
from postsieve.operators.novelty import distinct_keys, mark_novelty
from postsieve.operators.ranking import window_by
from postsieve.operators.settings import look_up
from postsieve.operators.unions import sum_by_key


def novelty_summary(
    batches: DataFrame, ledger: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count total, seen and new rows per run, with the ledger size before and after the run.

    A run with an empty batch is included if its `run_id` is in `runs`.
    """
    per_run = (
        mark_novelty(batches, ledger)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_total"),
            F.count_if(~F.col("is_new")).alias("n_seen"),
            F.count_if("is_new").alias("n_new"),
            F.count_if(F.col("is_new") & F.col("job_url").isNotNull()).alias("n_added"),
        )
    )
    initial_size = distinct_keys(ledger).agg(F.count("*")).scalar()
    ledger_after = initial_size + F.sum("n_added").over(Window.orderBy("run_id"))
    return (
        sum_by_key(["run_id"], per_run, runs.select("run_id"))
        .withColumn("ledger_after", ledger_after)
        .withColumn("ledger_before", F.col("ledger_after") - F.col("n_added"))
        .select("run_id", "n_total", "n_seen", "n_new", "ledger_before", "ledger_after")
    )


def already_seen(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return rows excluded because they were `seen_in` the initial `ledger` or an earlier `run`."""
    seen_df = mark_novelty(batches, ledger).filter(~F.col("is_new"))
    return seen_df.withColumns(
        {
            "seen_in": F.when(F.col("in_ledger"), "ledger").otherwise("run"),
            "first_run_id": F.when(~F.col("in_ledger"), F.col("first_run_id")),
        }
    ).drop("in_ledger", "is_new")


def run_to_run_diff(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Count URLs added, kept, changed and removed since the previous run with the same lookback."""
    run_window = Window.partitionBy("hours_old").orderBy("run_id")
    run_pairs = runs.select(
        "run_id",
        "hours_old",
        F.lag("run_id").over(run_window).alias("prev_run_id"),
    )
    url_details = batches.filter(F.col("job_url").isNotNull()).select(
        "run_id", "job_url", F.struct(*TRACKED_COLUMNS).alias("details")
    )

    url_window = window_by("job_url", "hours_old").orderBy("run_id")
    in_prev_run = F.lag("run_id").over(url_window) == F.col("prev_run_id")
    has_changed = in_prev_run & (F.lag("details").over(url_window) != F.col("details"))
    per_run = (
        look_up(url_details, run_pairs, "run_id", "inner", spread_by=["job_url"])
        .withColumns({"kept": in_prev_run, "changed": has_changed})
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_urls"),
            F.count_if("kept").alias("n_kept"),
            F.count_if("changed").alias("n_changed"),
        )
    )
    return (
        run_pairs.join(per_run, "run_id", "left")
        .fillna(0, ["n_urls", "n_kept", "n_changed"])
        .select(
            "run_id",
            "prev_run_id",
            (F.col("n_urls") - F.col("n_kept")).alias("n_added"),
            "n_kept",
            "n_changed",
            (F.lag("n_urls").over(run_window) - F.col("n_kept")).alias("n_gone"),
        )
        .filter(F.col("prev_run_id").isNotNull())
    )


def expiry_cost(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Count URL recurrences by gap in days, to show how many duplicates a ledger TTL would cause.

    `n_returns` counts the batch rows whose URL last appeared in a batch `gap_days` days earlier.
    `n_repeated` counts those with a longer gap, which would be reported again if ledger entries
    expired `gap_days` days after they were last seen.
    """
    run_dates = runs.select("run_id", F.col("started_at").cast("date").alias("day"))
    with_url = batches.filter(F.col("job_url").isNotNull())
    last_seen = F.lag("day").over(window_by("job_url").orderBy("run_id"))
    recurrences = (
        look_up(with_url, run_dates, "run_id", "inner", spread_by=["job_url"])
        .select(F.datediff("day", last_seen).alias("gap_days"))
        .dropna()
        .groupBy("gap_days")
        .agg(F.count("*").alias("n_returns"))
    )
    cumulative_count = F.sum("n_returns").over(Window.orderBy(F.desc("gap_days")))
    return recurrences.withColumn("n_repeated", cumulative_count - F.col("n_returns"))


def discovery_lag(new_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the per-site distribution of days from a posting's date to the run that reports it."""
    lag_days = F.datediff(F.col("started_at").cast("date"), "date_posted").alias(
        "lag_days"
    )
    per_lag = (
        new_df.groupBy("run_id", "site", "date_posted")
        .count()
        .join(runs, "run_id")
        .groupBy("site", lag_days)
        .agg(F.sum("count").alias("n_new"))
    )
    site_window = Window.partitionBy("site")
    share = F.sum("n_new").over(site_window.orderBy("lag_days")) / F.sum("n_new").over(
        site_window
    )
    return per_lag.withColumn("cumulative_share", share)


def catch_up_gain(new_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Count new rows per weekly run, split by whether an earlier daily run covered their date."""
    started_at = F.col("started_at")
    dates = F.sequence(
        lookback_start_date(started_at, DAILY_HOURS), started_at.cast("date")
    )
    covered_dates = (
        runs.filter(F.col("hours_old") == DAILY_HOURS)
        .withColumn("date_posted", F.explode(dates))
        .groupBy("date_posted")
        .agg(F.min("run_id").alias("covered_by"))
    )
    weekly_runs = runs.filter(F.col("hours_old") == WEEKLY_HOURS).select("run_id")
    n_missed = F.when(F.col("covered_by") < F.col("run_id"), F.col("count")).otherwise(
        0
    )
    per_day = (
        new_df.groupBy("run_id", "date_posted")
        .count()
        .join(weekly_runs, "run_id")
        .join(covered_dates, "date_posted", "left")
        .select(
            "run_id",
            F.col("count").alias("n_new"),
            n_missed.alias("n_missed"),
            (F.col("count") - n_missed).alias("n_uncovered"),
        )
    )
    return sum_by_key(["run_id"], per_day, weekly_runs)
