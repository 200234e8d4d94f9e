"""Reports on search yield, failures and coverage, for tuning the search grid."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.columns import SEARCH_COLUMNS
from postsieve.functions.dates import hours_before
from postsieve.functions.text import folded
from postsieve.operators.joins import salted_join
from postsieve.operators.novelty import new_postings, unseen
from postsieve.operators.ranking import aggregate_by, number_rows, top_per_group
from postsieve.operators.search import (
    SearchSpec,
    cap_per_search,
    filter_recent,
    filter_sites,
    match_titles,
    select_searchable,
    with_match_keys,
)
from postsieve.operators.settings import cross_join_settings, look_up, mark_containing
from postsieve.operators.unions import sum_by_key, union_by_name
from postsieve.scratch import materialize


def search_yield(
    searches: DataFrame, runs: DataFrame, results: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return the row count and status (`found`, `error` or `empty`) of each search in each run."""
    key = ["run_id", *SEARCH_COLUMNS]
    # A search with only errors in a run has a count of 0; an empty search has no map entry.
    counts = F.map_from_entries(F.collect_list(F.struct("run_id", "n_found"))).alias(
        "counts"
    )
    per_search = (
        sum_by_key(
            key, results.select(*key, F.lit(1).alias("n_found")), errors.select(*key)
        )
        .groupBy(*SEARCH_COLUMNS)
        .agg(counts)
    )
    n_found = F.try_element_at("counts", "run_id")
    status = F.when(n_found > 0, "found").when(n_found == 0, "error").otherwise("empty")
    planned_searches = searches.join(per_search, list(SEARCH_COLUMNS), "left")
    return cross_join_settings(planned_searches, runs.select("run_id")).select(
        *key, F.zeroifnull(n_found).alias("n_found"), status.alias("status")
    )


def failed_search_recovery(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Find each failed search's next successful run, and the next that also backfilled the gap.

    A run backfills the gap if its lookback window starts no later than that of the failed run.
    """
    lookback_start = hours_before(F.col("started_at"), F.col("hours_old")).alias(
        "opens_at"
    )
    numbered_runs = number_rows(
        runs.select("run_id", lookback_start), ["run_id"], "run_no"
    )
    numbered_runs = materialize(numbered_runs, "runs")
    search_key = list(SEARCH_COLUMNS)
    failure_key = [*SEARCH_COLUMNS, "run_no"]

    def join_runs(df: DataFrame, run_lookup: DataFrame, on: str, how: str) -> DataFrame:
        return look_up(df, run_lookup, on, how, spread_by=search_key)

    distinct_errors = errors.select(*search_key, "run_id").distinct()
    failures = join_runs(
        distinct_errors, numbered_runs.drop("opens_at"), "run_id", "inner"
    )
    streak_id = F.col("run_no") - F.row_number().over(
        Window.partitionBy(*search_key).orderBy("run_no")
    )
    next_ok_run_no = F.max("run_no").over(Window.partitionBy(*search_key, "streak")) + 1
    failures = failures.withColumn("streak", streak_id).withColumn(
        "next_no", next_ok_run_no
    )
    failures = materialize(failures, "failures")

    candidates = join_runs(
        failures.select(*failure_key),
        _find_covering_runs(numbered_runs),
        "run_no",
        "inner",
    )
    successful = candidates.join(
        failures.select(*search_key, "run_id"), [*search_key, "run_id"], "left_anti"
    )
    covering_runs = successful.groupBy(*failure_key).agg(
        F.min("run_id").alias("covering_run_id")
    )
    next_runs = numbered_runs.select("run_no", "run_id").toDF(
        "next_no", "next_ok_run_id"
    )
    recovered = join_runs(failures, next_runs, "next_no", "left").join(
        covering_runs, failure_key, "left"
    )
    return recovered.select("run_id", *search_key, "next_ok_run_id", "covering_run_id")


def _find_covering_runs(numbered_runs: DataFrame) -> DataFrame:
    """Pair each `run_no` with the `run_id` of every later run whose lookback starts no later.

    Candidates are bounded by the last such run, so they span one week if runs are chronological.
    """
    last_run_no = F.max("run_no").over(Window.orderBy("opens_at"))
    later_run_no = F.explode(F.sequence(F.col("run_no") + 1, "last")).alias("later_no")
    covered_runs = numbered_runs.withColumn("last", last_run_no).filter("last > run_no")
    candidates = covered_runs.select("run_no", "opens_at", later_run_no)
    later_runs = numbered_runs.select("run_no", "run_id", "opens_at").toDF(
        "later_no", "run_id", "reaches"
    )
    return (
        candidates.join(later_runs, "later_no")
        .filter("reaches <= opens_at")
        .select("run_no", "run_id")
    )


def error_causes(errors: DataFrame) -> DataFrame:
    """Count failed searches and affected locations per run and cause.

    The cause is the lowercased message with whitespace normalized, or `unknown` if there is none.
    """
    cause = F.coalesce(
        folded(F.regexp_replace("message", r"[ \t\r\n]+", " ")), F.lit("unknown")
    )
    return (
        errors.groupBy("run_id", cause.alias("cause"), "search_location")
        .agg(F.count_distinct("search_title").alias("n_searches"))
        .groupBy("run_id", "cause")
        .agg(F.sum("n_searches").alias("n_searches"), F.count("*").alias("n_locations"))
    )


def cap_losses(
    feed: DataFrame, spec: SearchSpec, as_of: datetime, hours: int
) -> DataFrame:
    """For each search over its cap, count matches, truncated rows and URLs no search returns."""
    cap = spec.results_per_search
    search_key = ["title_pos", "search_title", "location_key"]
    locations = spec.keyed_locations()
    recent = filter_recent(filter_sites(feed, spec.sites), as_of, hours)
    matched = match_titles(select_searchable(recent), spec)
    capped = cap_per_search(matched, cap, search_key).join(
        locations.select("location_key").distinct(), "location_key"
    )

    per_url = matched.groupBy(*search_key, "job_url").agg(
        F.count("*").alias("n_matches")
    )
    lost_urls = unseen(
        per_url.filter(F.col("job_url").isNotNull()), capped, spread_by=search_key
    )
    truncated_searches = sum_by_key(
        search_key,
        per_url.drop("job_url"),
        lost_urls.select(*search_key, F.lit(1).alias("n_lost_urls")),
    ).filter(F.col("n_matches") > cap)
    return salted_join(
        locations,
        truncated_searches,
        ["location_key"],
        "inner",
        spread_by=["location_pos"],
    ).select(
        "title_pos",
        "location_pos",
        *SEARCH_COLUMNS,
        "n_matches",
        (F.col("n_matches") - cap).alias("n_cut"),
        "n_lost_urls",
    )


def search_contribution(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the rows, distinct URLs, exclusive URLs and new postings attributed to each search."""
    per_url = results.groupBy(*SEARCH_COLUMNS, "job_url").agg(
        F.count("*").alias("n_rows")
    )
    counts = per_url.withColumn(
        "n_urls", F.col("job_url").isNotNull().cast("int")
    ).drop("job_url")
    url_searches = aggregate_by(
        per_url.filter(F.col("job_url").isNotNull()),
        ["job_url"],
        F.count("*").alias("n_searches"),
        F.min(F.struct(*SEARCH_COLUMNS)).alias("search"),
    )
    exclusive = url_searches.filter("n_searches = 1").select(
        "search.*", F.lit(1).alias("n_exclusive")
    )
    new_df = new_postings(results, ledger).select(
        *SEARCH_COLUMNS, F.lit(1).alias("n_new")
    )
    return sum_by_key(SEARCH_COLUMNS, counts, exclusive, new_df)


def feed_coverage(
    feed: DataFrame, results: DataFrame, ledger: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Classify each feed URL as reported by the recorded runs, or by the reason it was not."""
    site_postings = filter_sites(feed, spec.sites)
    title_matches = _mark_searched_titles(site_postings, spec).filter("is_searched")
    search_matches = salted_join(
        title_matches.select("job_url", "location_key").distinct(),
        spec.keyed_locations().select("location_key").distinct(),
        ["location_key"],
        "inner",
        spread_by=["job_url"],
    )
    first_is_dated = F.min_by(F.col("date_posted").isNotNull(), "seq").alias("dated")
    result_urls = results.groupBy("run_id", "job_url").agg(first_is_dated)

    # In priority order: a URL gets the outcome of the first DataFrame that contains it.
    urls_by_outcome = {
        "already_seen": ledger,
        "reported": result_urls.filter("dated"),
        "dropped_undated": result_urls.filter(~F.col("dated")),
        "missed": search_matches,
        "no_matching_search": site_postings,
    }
    ranked = [
        df.select("job_url", F.lit(rank).alias("rank"))
        for rank, df in enumerate(urls_by_outcome.values())
    ]
    outcome = F.coalesce(
        F.get(F.lit(list(urls_by_outcome)), F.min("rank")), F.lit("site_not_searched")
    )
    return (
        union_by_name(feed.select("job_url", "listed_at"), *ranked)
        .groupBy("job_url")
        .agg(F.min("listed_at").alias("first_listed_at"), outcome.alias("outcome"))
        .filter(F.col("job_url").isNotNull() & F.col("first_listed_at").isNotNull())
    )


def unsearched_titles(feed: DataFrame, spec: SearchSpec, n: int = 5) -> DataFrame:
    """Return the top `n` posting titles per searched location that no search title matches."""
    valid_postings = feed.filter(F.col("job_url").isNotNull() & (F.col("title") != ""))
    counts = (
        _mark_searched_titles(valid_postings, spec)
        .filter(~F.col("is_searched"))
        .groupBy(
            F.col("location_key").alias("location"), F.col("title_key").alias("title")
        )
        .agg(F.count_distinct("job_url").alias("n_urls"))
    )
    top = top_per_group(
        counts, ["location"], [F.desc("n_urls"), "title"], n, "title_rank"
    )
    locations = (
        spec.keyed_locations()
        .select(F.col("location_key").alias("location"))
        .distinct()
    )
    return top.join(locations, "location").select(
        "location", "title_rank", "title", "n_urls"
    )


def _mark_searched_titles(feed: DataFrame, spec: SearchSpec) -> DataFrame:
    keyed_feed = with_match_keys(feed)
    terms = spec.keyed_titles()
    return mark_containing(
        keyed_feed, "title_key", terms, "term", "is_searched", spread_by=["posting_id"]
    )
