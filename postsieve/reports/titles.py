"""Reports that identify redundant search titles.

Both reports first aggregate URLs into *patterns*: a set of search titles, with the number of URLs
found by exactly those titles. The pattern count is bounded regardless of the URL count (at most
511 for nine titles), so the cost of comparing titles does not grow with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import aggregate_by, first_per_group
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize

# Maximum number of patterns per location to collect into a single row.
MAX_GATHERED_PATTERNS = 1024


def title_overlap(results: DataFrame) -> DataFrame:
    """Return URL counts, shared count and Jaccard index per pair of overlapping search titles."""
    exploded = _count_urls_by_title_set(results, []).withColumn(
        "title_a", F.explode("titles")
    )
    url_counts = exploded.groupBy("title_a").agg(F.sum("n_urls").alias("n_a"))
    later_titles = F.filter("titles", lambda title: title > F.col("title_a"))
    shared_counts = (
        exploded.withColumn("title_b", F.explode(later_titles))
        .groupBy("title_a", "title_b")
        .agg(F.sum("n_urls").alias("n_shared"))
    )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        shared_counts.join(url_counts, "title_a")
        .join(url_counts.toDF("title_b", "n_b"), "title_b")
        .select(
            "title_a", "title_b", "n_a", "n_b", "n_shared", jaccard.alias("jaccard")
        )
    )


def greedy_title_cover(results: DataFrame) -> DataFrame:
    """Select search titles that cover every URL found in each location, using greedy set cover.

    Each step picks the title with the most uncovered URLs, breaking ties by ascending title. While
    any location has too many patterns for one row, each distributed pass picks one title per
    location. The remaining picks are then computed within a single row per location.
    """
    uncovered = materialize(
        _count_urls_by_title_set(results, ["search_location"]), "patterns"
    )
    picks = []
    while _exceeds_collect_limit(uncovered):
        pick = materialize(_select_best_titles(uncovered), "picks")
        picks.append(pick.withColumn("pick_no", F.lit(len(picks) + 1)))
        joined = salted_join(
            uncovered, pick, ["search_location"], "inner", spread_by=["titles"]
        )
        remaining = joined.filter(~F.array_contains("titles", F.col("search_title")))
        uncovered = materialize(remaining.select(*uncovered.columns), "patterns")

    cumulative_window = Window.partitionBy("search_location").orderBy("pick_no")
    return union_by_name(
        *picks, _compute_remaining_picks(uncovered, len(picks))
    ).select(
        "search_location",
        "pick_no",
        "search_title",
        "n_added",
        F.sum("n_added").over(cumulative_window).alias("n_covered"),
    )


def _count_urls_by_title_set(results: DataFrame, within: Sequence[str]) -> DataFrame:
    titles = F.sort_array(F.collect_set("search_title")).alias("titles")
    with_url = results.filter(F.col("job_url").isNotNull())
    per_url = aggregate_by(with_url, ["job_url", *within], titles)
    return per_url.groupBy(*within, "titles").agg(F.count("*").alias("n_urls"))


def _exceeds_collect_limit(patterns: DataFrame) -> bool:
    pattern_counts = patterns.groupBy("search_location").count()
    return not pattern_counts.filter(F.col("count") > MAX_GATHERED_PATTERNS).isEmpty()


def _select_best_titles(patterns: DataFrame) -> DataFrame:
    gains = (
        patterns.withColumn("search_title", F.explode("titles"))
        .groupBy("search_location", "search_title")
        .agg(F.sum("n_urls").alias("n_added"))
    )
    return first_per_group(
        gains, ["search_location"], [F.desc("n_added"), "search_title"]
    )


def _compute_remaining_picks(patterns: DataFrame, pick_offset: int) -> DataFrame:
    per_location = patterns.groupBy("search_location").agg(
        F.collect_list(F.struct("titles", "n_urls")).alias("uncovered")
    )
    empty_picks = (
        F.array().cast("array<struct<loss: long, title: string>>").alias("picks")
    )
    candidate_titles = _distinct_titles(F.col("uncovered"))
    cover = F.aggregate(
        candidate_titles, F.struct("uncovered", empty_picks), _pick_next_title
    )
    return per_location.select("search_location", F.posexplode(cover.picks)).select(
        "search_location",
        (F.col("pos") + pick_offset + 1).alias("pick_no"),
        F.col("col.title").alias("search_title"),
        (-F.col("col.loss")).alias("n_added"),
    )


def _distinct_titles(patterns: Column) -> Column:
    return F.array_distinct(F.flatten(patterns.titles))


def _pick_next_title(state: Column, _step: Column) -> Column:
    def score_title(title: Column) -> Column:
        """Score a title by its negated gain, so that the minimum struct is the best title."""
        covered = F.filter(
            state.uncovered, lambda pattern: F.array_contains(pattern.titles, title)
        )
        loss = F.aggregate(
            covered.n_urls, F.lit(0).cast("long"), lambda acc, n: acc - n
        )
        return F.struct(loss.alias("loss"), title.alias("title"))

    def apply_pick(best: Column) -> Column:
        remaining = F.filter(
            state.uncovered,
            lambda pattern: ~F.array_contains(pattern.titles, best.title),
        )
        return F.struct(
            remaining.alias("uncovered"),
            F.array_append(state.picks, best).alias("picks"),
        )

    best = F.array_min(F.transform(_distinct_titles(state.uncovered), score_title))
    # Passing `best` through a one-element array evaluates it once instead of once per pattern.
    next_state = F.transform(F.array(best), apply_pick)[0]
    return F.when(F.size(state.uncovered) == 0, state).otherwise(next_state)
