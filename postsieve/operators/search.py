"""Run a grid of searches (every title in every location) against a feed of postings.

A posting matches a search if its location equals the search location and its title contains the
search title as a literal substring, ignoring case. Hits are ranked and capped before the join with
the locations table, so a large city is reduced to a few rows per task before any join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.columns import SEARCH_COLUMNS
from postsieve.frames import create_small_df
from postsieve.functions.dates import LOOKBACK_HOURS, lookback_start_date, moment
from postsieve.operators.as_of import join_top_candidates_as_of
from postsieve.operators.cleaning import (
    clean_batch,
    distinct_postings,
    drop_undated,
    is_undated,
)
from postsieve.operators.joins import prefilter_by_keys, salted_join
from postsieve.operators.ranking import first_per_group, number_rows, top_per_group
from postsieve.operators.settings import (
    contains_join,
    cross_join_settings,
    filter_by_settings,
    look_up,
)
from postsieve.scratch import materialize

# Default job boards, boards that are never searched, and the result limit per search.
DEFAULT_SITES = ("linkedin", "indeed", "zip_recruiter", "google")
EXCLUDED_SITES = ("glassdoor",)
RESULTS_PER_SEARCH = 20

# Sort order of a run's hits, which determines the hit kept when deduplicating by URL.
HIT_ORDER = ("title_pos", "location_pos", "hit_rank")


@dataclass(frozen=True)
class SearchSpec:
    """Search configuration. Positions are unique and determine the search order.

    Attributes:
        titles: `title_pos` and `search_title`.
        locations: `location_pos` and `search_location`.
        sites: `site`.
        results_per_search: maximum number of postings per search, across all sites.
    """

    titles: DataFrame
    locations: DataFrame
    sites: DataFrame
    results_per_search: int = RESULTS_PER_SEARCH

    @classmethod
    def from_lists(
        cls,
        spark: SparkSession,
        titles: Sequence[str],
        locations: Sequence[str],
        sites: Sequence[str] = DEFAULT_SITES,
        results_per_search: int = RESULTS_PER_SEARCH,
    ) -> "SearchSpec":
        """Build a spec from plain lists, such as those in a settings file."""

        def to_indexed_df(
            values: Sequence[str], position_col: str, value_col: str
        ) -> DataFrame:
            return create_small_df(
                spark, f"{position_col} long, {value_col} string", enumerate(values)
            )

        return cls(
            to_indexed_df(titles, "title_pos", "search_title"),
            to_indexed_df(locations, "location_pos", "search_location"),
            to_indexed_df(sites, "site_pos", "site"),
            results_per_search,
        )

    def without_repeats(self) -> "SearchSpec":
        """Return a copy with titles and locations deduplicated by exact text, keeping the first."""
        return replace(
            self,
            titles=first_per_group(self.titles, ["search_title"], ["title_pos"]),
            locations=first_per_group(
                self.locations, ["search_location"], ["location_pos"]
            ),
        )

    def keyed_titles(self) -> DataFrame:
        """Return the titles with a lowercase `term` for substring matching on posting titles."""
        term = F.lower("search_title").alias("term")
        return self.titles.select("title_pos", "search_title", term)

    def keyed_locations(self) -> DataFrame:
        """Return the locations with the lowercase join key `location_key`."""
        key = F.lower("search_location").alias("location_key")
        return self.locations.select("location_pos", "search_location", key)


def validate_look_back(hours: int) -> None:
    """Raise ValueError unless the lookback is one day or one week."""
    if hours not in LOOKBACK_HOURS:
        raise ValueError(
            f"the look-back must be one of {LOOKBACK_HOURS} hours, not {hours}"
        )


def search_grid(titles: DataFrame, locations: DataFrame, *extra_cols: str) -> DataFrame:
    """Cross join titles and locations, with a 1-based `search_idx` in title-major order."""
    numbered = number_rows(
        cross_join_settings(locations, titles),
        ["title_pos", "location_pos"],
        "search_idx",
    )
    return numbered.select("search_idx", *extra_cols, *SEARCH_COLUMNS)


def distinct_searches(titles: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all title and location pairs, deduplicated by exact text."""
    return cross_join_settings(
        locations.select("search_location").distinct(),
        titles.select("search_title").distinct(),
    )


def tag_search(df: DataFrame, title: str | Column, location: str | Column) -> DataFrame:
    """Tag each row with the search that found it, overwriting any existing tags."""
    return df.withColumns(
        {"search_title": F.lit(title), "search_location": F.lit(location)}
    )


def searched_sites(
    sites: DataFrame, exclude: Sequence[str] = EXCLUDED_SITES
) -> DataFrame:
    """Return the configured sites that are not excluded."""
    return sites.select("site").filter(~F.col("site").isin(*exclude))


def filter_sites(
    feed: DataFrame, sites: DataFrame, exclude: Sequence[str] = EXCLUDED_SITES
) -> DataFrame:
    """Keep postings whose site exactly matches one of the searched sites."""
    return filter_by_settings(
        feed, searched_sites(sites, exclude), "site", spread_by=["posting_id"]
    )


def filter_recent(
    feed: DataFrame, as_of: datetime | Column, hours: int | Column
) -> DataFrame:
    """Keep postings listed by `as_of` and posted within the last `hours`, at day granularity.

    Undated postings are kept, as they are on the job boards. Cleaning drops and counts them later.
    """
    date_posted = F.col("date_posted")
    in_window = date_posted.between(
        lookback_start_date(as_of, hours), moment(as_of).cast("date")
    )
    recent = feed.filter(date_posted.isNull() | in_window)
    if "listed_at" not in feed.columns:
        return recent
    return recent.filter(F.col("listed_at") <= moment(as_of))


def with_match_keys(feed: DataFrame) -> DataFrame:
    """Add the lowercase `title_key` and `location_key` columns used to match searches."""
    return feed.withColumns(
        {"title_key": F.lower("title"), "location_key": F.lower("location")}
    )


def select_searchable(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct postings with only the columns needed for searching, plus `extra_cols`.

    This keeps descriptions out of the ranking and cleaning shuffles; see `posting_details`.
    """
    keyed = with_match_keys(feed.dropna(subset=["title", "location"]))
    required_cols = (
        "posting_id",
        "job_url",
        "date_posted",
        "title_key",
        "location_key",
    )
    return keyed.select(*required_cols, *extra_cols).distinct()


def match_titles(postings: DataFrame, spec: SearchSpec) -> DataFrame:
    """Join each posting from `select_searchable` to every configured title it matches."""
    titles = spec.keyed_titles()
    return contains_join(
        postings, "title_key", titles, "term", spread_by=["posting_id"]
    )


def search_match(feed: DataFrame, spec: SearchSpec) -> DataFrame:
    """Join each distinct full posting to the positions and text of every search it matches."""
    postings = with_match_keys(distinct_postings(feed))
    titles = spec.keyed_titles().withColumnRenamed("search_title", "_title")
    locations = spec.keyed_locations().withColumnRenamed("search_location", "_location")
    matched = contains_join(
        postings, "title_key", titles, "term", spread_by=["posting_id"]
    )
    hits = salted_join(
        matched, locations, ["location_key"], "inner", spread_by=["posting_id"]
    )
    tagged = tag_search(hits, F.col("_title"), F.col("_location"))
    return tagged.drop("term", "title_key", "location_key", "_title", "_location")


def cap_per_search(
    hits: DataFrame,
    n: int = RESULTS_PER_SEARCH,
    search_keys: Sequence[str] = ("title_pos", "location_pos"),
) -> DataFrame:
    """Keep the `n` newest hits per search and add `hit_rank`: undated last, ties by `posting_id`."""
    order_by = [F.desc_nulls_last("date_posted"), "posting_id"]
    return top_per_group(hits, search_keys, order_by, n, "hit_rank")


def capped_hits(
    feed: DataFrame, spec: SearchSpec, as_of: datetime, hours: int
) -> DataFrame:
    """Return the top hits of every search at `as_of`, ranked and tagged but not cleaned."""
    recent = filter_recent(filter_sites(feed, spec.sites), as_of, hours)
    matched = match_titles(
        select_searchable(recent, "site", "title", "company", "location"), spec
    )
    top_hits = cap_per_search(
        matched, spec.results_per_search, ["title_pos", "location_key"]
    )
    locations = spec.keyed_locations()
    hits = salted_join(
        locations, top_hits, ["location_key"], "inner", spread_by=["location_pos"]
    )
    return hits.drop("term", "title_key", "location_key")


def run_hits(
    feed: DataFrame, spec: SearchSpec, as_of: datetime, hours: int
) -> DataFrame:
    """Return the search hits for one run, without the posting detail columns.

    A duplicate location returns the same postings later in the order, so URL deduplication would
    always drop them. Its hits are returned once, under the location's first occurrence.
    """
    validate_look_back(hours)
    recent = filter_recent(filter_sites(feed, spec.sites), as_of, hours)
    return _cap_and_join_locations(
        match_titles(select_searchable(recent), spec), spec, []
    )


def all_run_hits(feed: DataFrame, spec: SearchSpec, runs: DataFrame) -> DataFrame:
    """Compute `run_hits` for all `runs` in one pass, tagging each hit with its `run_id`."""
    matched = match_titles(
        select_searchable(filter_sites(feed, spec.sites), "listed_at"), spec
    )
    candidates = _join_candidate_runs(
        matched, runs, ["title_pos", "location_key"], spec.results_per_search
    )
    return _cap_and_join_locations(candidates, spec, ["run_id"])


def count_per_search(hits: DataFrame, spec: SearchSpec, runs: DataFrame) -> DataFrame:
    """Count hits per run and search as `n_found`, including searches with no hits."""
    keys = ["run_id", "title_pos", "location_key"]
    hit_counts = hits.groupBy(*keys).agg(F.count("*").alias("n_found"))
    grid = cross_join_settings(
        cross_join_settings(spec.keyed_locations(), spec.titles), runs.select("run_id")
    )
    search_counts = grid.join(hit_counts, keys, "left").fillna({"n_found": 0})
    return search_counts.select(
        "run_id", "title_pos", "location_pos", *SEARCH_COLUMNS, "n_found"
    )


def build_batches(hits: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each run's cleaned batch of full postings, tagged with their first matching search.

    `hits` is read twice and should be materialized first.
    """
    run_keys = ["run_id"] if "run_id" in hits.columns else []
    cleaned_hits = clean_batch(hits, HIT_ORDER, [*run_keys, "job_url"])
    return _join_posting_details(
        cleaned_hits.select(*run_keys, "posting_id", *SEARCH_COLUMNS), feed, hits
    )


def collect_batch(
    feed: DataFrame, spec: SearchSpec, as_of: datetime, hours: int
) -> DataFrame:
    """Search the feed and return the cleaned batch for one run."""
    hits = materialize(run_hits(feed, spec, as_of, hours), "hits")
    return build_batches(hits, filter_recent(feed, as_of, hours))


def collect_retries(
    feed: DataFrame,
    sites: DataFrame,
    errors: DataFrame,
    runs: DataFrame,
    results_per_search: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Retry each failed search as of its original run time and return one cleaned batch."""
    retry_keys = ["run_id", *SEARCH_COLUMNS]
    search_keys = ["term", "location_key"]
    key_exprs = {
        "term": F.lower("search_title"),
        "location_key": F.lower("search_location"),
    }
    retries = materialize(
        errors.select(*retry_keys).distinct().withColumns(key_exprs), "retries"
    )
    postings = select_searchable(filter_sites(feed, sites), "listed_at")
    terms = retries.select("term").distinct()
    matched = contains_join(
        postings, "title_key", terms, "term", spread_by=["posting_id"]
    )

    failed_runs = runs.join(retries.select("run_id").distinct(), "run_id")
    candidates = _join_candidate_runs(
        matched, failed_runs, search_keys, results_per_search
    )
    top_hits = cap_per_search(candidates, results_per_search, ["run_id", *search_keys])
    cleaned_hits = clean_batch(
        top_hits.join(retries, ["run_id", *search_keys]), [*retry_keys, "hit_rank"]
    )
    cleaned_hits = materialize(
        cleaned_hits.select("posting_id", *retry_keys), "winners"
    )
    return _join_posting_details(cleaned_hits, feed, cleaned_hits)


def posting_details(feed: DataFrame) -> DataFrame:
    """Return distinct postings with all the columns stored in a batch."""
    return distinct_postings(feed).drop("listed_at")


def _join_posting_details(
    cleaned_hits: DataFrame, feed: DataFrame, hits: DataFrame
) -> DataFrame:
    """Join posting details, prefiltering the feed scan by `hits` to shuffle fewer descriptions."""
    prefiltered = prefilter_by_keys(drop_undated(feed), hits, ["posting_id"])
    return posting_details(prefiltered).join(cleaned_hits, "posting_id")


def _cap_and_join_locations(
    matched: DataFrame, spec: SearchSpec, run_keys: Sequence[str]
) -> DataFrame:
    top_hits = cap_per_search(
        matched, spec.results_per_search, [*run_keys, "title_pos", "location_key"]
    )
    grouped_locations = spec.keyed_locations().groupBy("location_key")
    first_locations = grouped_locations.agg(
        F.min("location_pos").alias("location_pos"),
        F.min_by("search_location", "location_pos").alias("search_location"),
    )
    return top_hits.join(first_locations, "location_key").drop("term", "title_key")


def _join_candidate_runs(
    matched: DataFrame, runs: DataFrame, search_keys: Sequence[str], limit: int
) -> DataFrame:
    """Join each matched posting to the `run_id` of every run where it could rank within `limit`.

    Dated postings join only the runs whose lookback window covers their date. Undated postings are
    eligible for every later run, so an as-of join on listing time keeps only the top candidates.
    """
    runs = runs.select("run_id", "started_at", "hours_old")
    start_date = lookback_start_date(F.col("started_at"), F.col("hours_old"))
    end_date = F.col("started_at").cast("date")
    window_date = F.explode(F.sequence(start_date, end_date))
    run_dates = runs.filter(start_date <= end_date).withColumn(
        "date_posted", window_date
    )
    dated_candidates = look_up(
        drop_undated(matched),
        run_dates,
        "date_posted",
        "inner",
        spread_by=["posting_id"],
    )

    undated = matched.filter(is_undated(matched))
    undated_candidates = join_top_candidates_as_of(
        undated,
        runs,
        search_keys,
        ["posting_id"],
        limit,
        known_from="listed_at",
        at="started_at",
    )
    candidates = dated_candidates.unionByName(undated_candidates)
    return candidates.filter("listed_at <= started_at").drop(
        "listed_at", "started_at", "hours_old"
    )
