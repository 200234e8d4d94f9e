"""Per-URL history: posting versions in the feed and presence intervals in the search results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.columns import TRACKED_COLUMNS
from postsieve.operators.ranking import aggregate_by, range_partition, window_by
from postsieve.operators.settings import look_up


def posting_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per URL and version.

    A row starts a version if it is its URL's first by listing time, or differs from the previous
    row in a tracked column. Each version is valid from its first listing until the next version's.
    A sponsored URL can have more rows than one task can sort, so the feed is range-partitioned and
    changes are detected per partition, then reconciled across partition boundaries.
    """
    order_by = ["job_url", "listed_at", "posting_id"]
    postings = (
        feed.filter(F.col("job_url").isNotNull())
        .select(*order_by, *TRACKED_COLUMNS)
        .distinct()
    )
    partitioned = range_partition(postings, order_by)
    # Only a partition's first and last URLs can cross a boundary, so each has at most two entries.
    joined = _compared(partitioned).join(
        F.broadcast(_slice_boundaries(partitioned)), ["_slice", "job_url"], "left"
    )
    version_starts = joined.filter(F.coalesce("is_edit", "opens_version", F.lit(True)))
    window = window_by("_slice", "job_url").orderBy("_place")
    return version_starts.select(
        "job_url",
        (F.zeroifnull("versions_before") + F.row_number().over(window)).alias(
            "version_no"
        ),
        "posting_id",
        *TRACKED_COLUMNS,
        F.col("listed_at").alias("valid_from"),
        F.coalesce(F.lead("listed_at").over(window), "next_start").alias("valid_to"),
    )


def _compared(partitioned: DataFrame) -> DataFrame:
    """Add `is_edit`, true if a tracked column differs from the URL's previous row.

    The flag is null for a URL's first row in each partition.
    """
    current = F.struct(*TRACKED_COLUMNS)
    previous = F.lag(current).over(window_by("_slice", "job_url").orderBy("_place"))
    return partitioned.withColumn("is_edit", previous != current)


def _slice_boundaries(partitioned: DataFrame) -> DataFrame:
    """Compute cross-partition version metadata for the first and last URL of each partition."""
    min_url = F.min("job_url").alias("low")
    max_url = F.max("job_url").alias("high")
    bounds = partitioned.groupBy("_slice").agg(min_url, max_url)
    boundary_rows = partitioned.join(F.broadcast(bounds), "_slice").filter(
        "job_url IN (low, high)"
    )
    boundary_stats = aggregate_by(
        _compared(boundary_rows),
        ["_slice", "job_url"],
        F.min_by(F.struct(*TRACKED_COLUMNS), "_place").alias("first_details"),
        F.max_by(F.struct(*TRACKED_COLUMNS), "_place").alias("last_details"),
        F.min("listed_at").alias("first_listed_at"),
        F.min(F.when(F.col("is_edit"), F.col("listed_at"))).alias("first_edited_at"),
        F.count_if("is_edit").alias("n_edits"),
    )
    url_window = Window.partitionBy("job_url").orderBy("_slice")
    later_partitions_window = (
        Window.partitionBy("job_url")
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unchanged = (
        F.lag("last_details").over(url_window).eqNullSafe(F.col("first_details"))
    )
    opens_version = F.col("opens_version")
    n_versions = F.col("n_edits") + opens_version.cast("long")
    first_start = F.when(opens_version, F.col("first_listed_at")).otherwise(
        F.col("first_edited_at")
    )
    return boundary_stats.withColumn("opens_version", ~is_unchanged).select(
        "_slice",
        "job_url",
        "opens_version",
        (F.sum(n_versions).over(url_window) - n_versions).alias("versions_before"),
        F.min(first_start).over(later_partitions_window).alias("next_start"),
    )


def presence_intervals(results: DataFrame) -> DataFrame:
    """Return each maximal interval of consecutive runs containing a URL (gaps and islands).

    A run with no results, for example during an outage, does not end an interval.
    """
    run_no = F.row_number().over(Window.orderBy("run_id"))
    runs = results.select("run_id").distinct().withColumn("run_no", run_no)
    url_counts = (
        results.filter(F.col("job_url").isNotNull())
        .groupBy("job_url", "run_id")
        .count()
    )

    url_window = Window.partitionBy("job_url")  # Each URL has at most one row per run.
    absences_before = F.col("run_no") - F.row_number().over(
        url_window.orderBy("run_no")
    )
    intervals = (
        look_up(url_counts, runs, "run_id", "inner", spread_by=["job_url"])
        .withColumn("absences_before", absences_before)
        .groupBy("job_url", "absences_before")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("n_runs"),
            F.sum("count").alias("n_rows"),
        )
    )
    interval_no = (
        F.row_number()
        .over(url_window.orderBy("first_run_id"))
        .cast("long")
        .alias("spell_no")
    )
    return intervals.select(
        "job_url", interval_no, "first_run_id", "last_run_id", "n_runs", "n_rows"
    )
