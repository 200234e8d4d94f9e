"""Approximate aggregations using Spark's mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.dates import minutes_between
from postsieve.operators.ranking import number_rows
from postsieve.scratch import materialize

# 2^14 registers or entries give a standard error of 0.8%.
SKETCH_BITS = 14
# With this many counters, a count is off by at most 0.03% of all rows.
TRACKED_COMPANIES = 10_000
# Merge sketches in two stages so that no task receives one from every input split.
MERGE_GROUPS = 256
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def run_sketches(results: DataFrame) -> DataFrame:
    """Return each run's exact `n_rows` and a HyperLogLog `sketch` of its URLs."""
    sketch = F.hll_sketch_agg(_url_hash(), SKETCH_BITS).alias("sketch")
    return results.groupBy("run_id").agg(F.count("*").alias("n_rows"), sketch)


def ledger_sketch(ledger: DataFrame) -> DataFrame:
    """Return one row with a HyperLogLog `sketch` of the ledger's URLs."""
    return (
        ledger.groupBy(_merge_group())
        .agg(F.hll_sketch_agg(_url_hash(), SKETCH_BITS).alias("sketch"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def ledger_growth(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Estimate distinct URLs per run and cumulatively, including the ledger, from sketches alone.

    Runs are merged in chunks of `MERGE_GROUPS`, so the global window sees one sketch per chunk.
    """
    chunk_id = F.floor(F.col("run_no") / MERGE_GROUPS)
    chunked_runs = _with_run_number(runs).withColumn("stretch", chunk_id)
    cross_chunk_union = F.hll_union_agg("sketch").over(Window.orderBy("stretch"))
    chunk_sketches = chunked_runs.groupBy("stretch").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    prior_chunks = chunk_sketches.select(F.col("stretch") + 1, cross_chunk_union).toDF(
        "stretch", "before"
    )
    within_chunk_union = F.hll_union_agg("sketch").over(
        Window.partitionBy("stretch").orderBy("run_id")
    )
    runs = chunked_runs.withColumn("within", within_chunk_union).join(
        prior_chunks, "stretch", "left"
    )
    cumulative_sketch = F.coalesce(F.hll_union("within", "before"), "within")
    # Skip an empty sketch: it has Spark's default size, and the union would be downsampled to it.
    initial_sketch = (
        ledger.filter(F.hll_sketch_estimate("sketch") > 0).select("sketch").scalar()
    )
    total_sketch = F.coalesce(F.hll_union("so_far", initial_sketch), "so_far")
    return runs.withColumn("so_far", cumulative_sketch).select(
        "run_id",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("est_urls"),
        F.hll_sketch_estimate(total_sketch).alias("est_total"),
    )


def run_overlap(results: DataFrame) -> DataFrame:
    """Estimate the size of the URL union and intersection for each pair of runs.

    The results are read once to build one Theta sketch per run. Only those sketches are compared.
    """
    results_with_url = results.filter(F.col("job_url").isNotNull())
    sketch = F.theta_sketch_agg(_url_hash(), SKETCH_BITS).alias("sketch")
    sketches = _with_run_number(
        materialize(results_with_url.groupBy("run_id").agg(sketch), "sketches")
    )
    earlier_runs = sketches.select(
        F.col("run_id").alias("run_a"), F.col("sketch").alias("a"), "run_no"
    )
    later_runs = sketches.filter(F.col("run_no") > 1).select(
        F.col("run_id").alias("run_b"),
        F.col("sketch").alias("b"),
        F.explode(F.sequence(F.lit(1), F.col("run_no") - 1)).alias("run_no"),
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS + 1))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), "est_union"
    )
    pairs = earlier_runs.join(later_runs, "run_no").withColumn("est_union", union_size)
    return pairs.select(
        "run_a", "run_b", "est_union", intersection_size.alias("est_shared")
    )


def frequent_companies(
    results: DataFrame, support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all companies with a row share of at least `support`, and none below `support - tolerance`."""
    threshold = support - tolerance / 2
    top_k = min(int(1 / (support - tolerance)) + 1, TRACKED_COMPANIES)
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_COMPANIES})"
    return (
        results.filter(F.col("company").isNotNull())
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(company, {TRACKED_COMPANIES})").alias(
                "sketch"
            ),
        )
        .groupBy(
            F.lit("all rows")
        )  # Unlike a global aggregate, this returns no row for empty input.
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("top"),
        )
        .select("n_rows", F.inline("top").alias("company", "est_rows"))
        .filter(F.col("est_rows") >= threshold * F.col("n_rows"))
        .drop("n_rows")
    )


def listing_delay(feed: DataFrame) -> DataFrame:
    """Estimate per-site percentiles of the minutes from the start of `date_posted` to `listed_at`."""
    delay = minutes_between(
        F.col("date_posted").cast("timestamp_ntz"), F.col("listed_at")
    )
    percentiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], RANK_ACCURACY)
    return (
        feed.filter(F.col("date_posted").isNotNull())
        .select("posting_id", "site", "date_posted", "listed_at")
        .distinct()
        .groupBy("site")
        .agg(
            F.count("*").alias("n_postings"),
            percentiles[0].alias("p50_minutes"),
            percentiles[1].alias("p90_minutes"),
            percentiles[2].alias("p99_minutes"),
        )
    )


def _with_run_number(runs: DataFrame) -> DataFrame:
    """Add the row number `run_no`, computed from the `run_id` column alone."""
    return runs.join(number_rows(runs.select("run_id"), ["run_id"], "run_no"), "run_id")


def _url_hash() -> Column:
    """Hash non-null URLs so that empty strings, which sketches ignore, are still counted."""
    return F.when(F.col("job_url").isNotNull(), F.xxhash64("job_url"))


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
