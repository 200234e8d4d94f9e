"""Forecast how many rows each search will return in a run.

A forecast is the run's total row count times the search's share of it. The total follows the trend
of earlier runs with the same lookback window. The share is the search's historical share, shrunk
towards a prior based on its title and location, because most searches have too little data.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.columns import SEARCH_COLUMNS
from postsieve.functions.dates import minutes_between, moment
from postsieve.operators.settings import look_up
from postsieve.operators.unions import sum_by_key
from postsieve.scratch import materialize

# When the title and location prior expects this many rows, the prior and the search's own history
# are weighted equally.
SHRINKAGE_PRIOR_ROWS = 5
# Minimum runs needed to fit a trend, and the maximum factor to extrapolate beyond observed sizes.
MIN_TREND_RUNS = 3
MAX_TREND_FACTOR = 1.5


def forecast_yield(
    searches: DataFrame,
    results: DataFrame,
    runs: DataFrame,
    run_at: datetime,
    hours_old: int,
) -> DataFrame:
    """Return the `predicted` row count per distinct search at `run_at`, based on past results."""
    observed = results.select(*SEARCH_COLUMNS, F.lit(1).alias("n_rows"))
    counts = sum_by_key(
        SEARCH_COLUMNS, observed, searches.withColumn("n_planned", F.lit(1))
    )
    counts = materialize(counts, "yields")
    n_total = counts.agg(F.sum("n_rows")).first()[0] or 1
    per_title = counts.groupBy("search_title").agg(F.sum("n_rows").alias("n_title"))
    per_location = counts.groupBy("search_location").agg(
        F.sum("n_rows").alias("n_location")
    )

    prior = F.col("n_title") / n_total * F.col("n_location")
    history_weight = prior / (prior + SHRINKAGE_PRIOR_ROWS)
    share = (history_weight * F.col("n_rows") + (1 - history_weight) * prior) / n_total
    predicted = share * _estimate_run_size(results, runs, run_at, hours_old)

    planned = counts.filter(F.col("n_planned") > 0).join(
        per_location, "search_location"
    )
    enriched = look_up(
        planned, per_title, "search_title", "inner", spread_by=["search_location"]
    )
    return enriched.select(*SEARCH_COLUMNS, predicted.alias("predicted"))


def backtest_last_run(
    searches: DataFrame, results: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each search's `n_found` in the last run and the count `predicted` from prior runs."""
    last_run = runs.orderBy(F.desc("run_id")).first()
    if last_run is None:
        defaults = {"n_found": F.lit(0).cast("long"), "predicted": F.lit(0.0)}
        return searches.select(*SEARCH_COLUMNS).withColumns(defaults)
    history = results.filter(F.col("run_id") < last_run.run_id)
    actuals = (
        results.filter(F.col("run_id") == last_run.run_id)
        .groupBy(*SEARCH_COLUMNS)
        .count()
    )
    return (
        forecast_yield(searches, history, runs, last_run.started_at, last_run.hours_old)
        .join(actuals, list(SEARCH_COLUMNS), "left")
        .select(*SEARCH_COLUMNS, F.zeroifnull("count").alias("n_found"), "predicted")
    )


def _estimate_run_size(
    results: DataFrame, runs: DataFrame, run_at: datetime, hours_old: int
) -> float:
    """Estimate a run's total row count. Runs with no results are excluded as outages."""
    run_sizes = results.groupBy("run_id").count().join(runs, "run_id")
    comparable_size = F.when(F.col("hours_old") == hours_old, F.col("count"))
    stats = run_sizes.agg(
        F.avg("count").alias("mean_of_all"),
        F.avg(comparable_size).alias("mean"),
        F.count(comparable_size).alias("n_runs"),
        F.min(comparable_size).alias("least"),
        F.max(comparable_size).alias("most"),
        F.regr_intercept(
            comparable_size, minutes_between(moment(run_at), F.col("started_at"))
        ).alias("trend"),
    ).first()
    if stats.n_runs < MIN_TREND_RUNS or stats.trend is None:
        return stats.mean or stats.mean_of_all or 0.0
    return min(
        max(stats.trend, stats.least / MAX_TREND_FACTOR), stats.most * MAX_TREND_FACTOR
    )
