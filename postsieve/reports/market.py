"""Job market reports by location, company and site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.text import content_key, folded
from postsieve.operators.ranking import top_per_group
from postsieve.operators.unions import sum_by_key


def postings_rollup(new_df: DataFrame) -> DataFrame:
    """Roll up row and distinct company counts by search location, site and job type.

    `depth` is the number of grouping columns for a row. The grand total, at depth 0, is included
    even if the input is empty.
    """
    group_cols = ["search_location", "site", "job_type"]
    depth = F.lit(len(group_cols)) - F.bit_count(F.grouping_id())
    groups = new_df.rollup(*group_cols).agg(
        depth.alias("depth"),
        F.count("*").alias("n_new"),
        F.count_distinct("company").alias("n_companies"),
    )
    empty_total = new_df.sparkSession.range(1).select(F.lit(0).alias("depth"))
    return sum_by_key(["depth", *group_cols], groups, empty_total)


def top_hiring_companies(new_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` companies by row count per search location, ignoring case and padding."""
    counts = (
        new_df.groupBy("search_location", folded("company").alias("company_key"))
        .agg(F.count("*").alias("n_new"), F.max("date_posted").alias("latest_posted"))
        .filter(F.col("company_key").isNotNull())
    )
    order = [F.desc("n_new"), "company_key"]
    top = top_per_group(counts, ["search_location"], order, n, "company_rank")
    return top.select(
        "search_location", "company_rank", "company_key", "n_new", "latest_posted"
    )


def posting_trend(new_df: DataFrame) -> DataFrame:
    """Count daily postings per search location, with rolling current and previous 7-day totals."""
    daily = new_df.groupBy("search_location", "date_posted").agg(
        F.count("*").alias("n_new")
    )
    window = Window.partitionBy("search_location").orderBy(F.unix_date("date_posted"))
    return daily.withColumns(
        {
            "n_week": F.sum("n_new").over(window.rangeBetween(-6, 0)),
            "n_prev_week": F.coalesce(
                F.sum("n_new").over(window.rangeBetween(-13, -7)), F.lit(0)
            ),
        }
    )


def site_overlap(feed: DataFrame) -> DataFrame:
    """Count the job openings shared by each pair of sites, and how many each site listed first.

    Openings are matched by content key, then grouped by the order in which sites listed them.
    There are few distinct orders, so sites are compared once per order instead of once per opening.
    """
    first_listed = (
        feed.groupBy(content_key().alias("opening"), "site")
        .agg(F.min("listed_at").alias("listed_at"))
        .filter(F.col("opening").isNotNull() & F.col("site").isNotNull())
    )
    listing_rank = F.dense_rank().over(
        Window.partitionBy("opening").orderBy("listed_at")
    )
    listing_orders = (
        first_listed.withColumn("place", listing_rank)
        .groupBy("opening")
        .agg(F.sort_array(F.collect_list(F.struct("site", "place"))).alias("boards"))
        .groupBy("boards")
        .count()
    )
    a, b, n = F.col("a"), F.col("b"), F.col("count")
    return (
        listing_orders.withColumn("a", F.explode("boards"))
        .withColumn(
            "b", F.explode(F.filter("boards", lambda board: board.site > a.site))
        )
        .groupBy(a.site.alias("site_a"), b.site.alias("site_b"))
        .agg(
            F.sum(n).alias("n_shared"),
            F.sum(F.when(a.place < b.place, n).otherwise(0)).alias("n_a_first"),
            F.sum(F.when(b.place < a.place, n).otherwise(0)).alias("n_b_first"),
        )
    )
