"""Build batches for many users at once, each with their own search settings.

Many users search for the same city and title, so joining their searches directly to the feed would
cost O(users * postings). Instead the feed is ranked once per distinct term, location, site and
lookback window, and each search reads only the top results of the ranked lists for its sites.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.columns import SEARCH_COLUMNS
from postsieve.frames import fits_broadcast
from postsieve.functions.dates import LOOKBACK_HOURS, lookback_start_date, moment
from postsieve.operators.cleaning import clean_batch
from postsieve.operators.joins import prefilter_by_keys, salted_join
from postsieve.operators.search import (
    EXCLUDED_SITES,
    RESULTS_PER_SEARCH,
    cap_per_search,
    filter_recent,
    posting_details,
    select_searchable,
)
from postsieve.operators.settings import contains_join
from postsieve.scratch import materialize
from postsieve.session import use_small_tasks

_SEARCH_KEY = ("spec_id", "title_pos", "location_pos")
_RANKED_LIST_KEY = ("hours_old", "site", "location_key", "term")
_FIRST_PAGE_SIZE = 64


def collect_saved(
    feed: DataFrame, specs: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return the cleaned batch for every search spec at each of `run_times`.

    `specs` has `spec_id`, the arrays `titles`, `locations` and `sites`, `results_per_search` and
    `hours_old`. A spec with an empty array, a cap below 1 or an invalid lookback returns no rows.
    The result has `spec_id`, `as_of`, the first matching search's text and the posting's columns.
    """
    searches = _explode_searches(specs)
    max_cap = searches.agg(F.max("cap")).first()[0] or 1
    ranked = _ranked_lists(feed, searches, run_times, max_cap)

    requests = searches.withColumn("site", F.explode("sites")).drop("sites")
    requests = requests.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_number(F.col("cap"))))
    )
    pages = ranked.withColumn("page", _page_number(F.col("hit_rank")))
    within_cap = F.col("hit_rank") <= F.col("cap")
    # Disable broadcast: each posting is exploded by term, run time and lookback, but Spark's size
    # estimate counts it only once.
    site_hits = salted_join(
        requests,
        pages,
        [*_RANKED_LIST_KEY, "page"],
        "inner",
        spread_by=_SEARCH_KEY,
        may_broadcast=False,
    )
    site_hits = site_hits.filter(within_cap).drop("hit_rank")
    hits = cap_per_search(site_hits, max_cap, [*_SEARCH_KEY, "as_of"]).filter(
        within_cap
    )

    batches = clean_batch(
        hits, ["title_pos", "location_pos", "hit_rank"], ["spec_id", "as_of", "job_url"]
    ).select("spec_id", "as_of", "posting_id", *SEARCH_COLUMNS)
    details = posting_details(_prefilter_feed(feed, run_times))
    if not fits_broadcast(details):
        with use_small_tasks(feed.sparkSession):
            batches = materialize(batches, "hits")  # The salted join reads this twice.
    return salted_join(batches, details, ["posting_id"], "inner", spread_by=["spec_id"])


def _explode_searches(specs: DataFrame) -> DataFrame:
    """Explode each valid spec into one row per title and location."""
    valid_specs = specs.withColumns(
        {
            "cap": F.coalesce("results_per_search", F.lit(RESULTS_PER_SEARCH)),
            "sites": F.array_except("sites", F.lit(list(EXCLUDED_SITES))),
        }
    ).filter(F.col("hours_old").isin(*LOOKBACK_HOURS) & (F.col("cap") >= 1))
    return (
        valid_specs.select(
            "*", F.posexplode("titles").alias("title_pos", "search_title")
        )
        .select("*", F.posexplode("locations").alias("location_pos", "search_location"))
        .select(*_SEARCH_KEY, *SEARCH_COLUMNS, "sites", "cap", "hours_old")
        .dropna(subset=list(SEARCH_COLUMNS))
        .withColumns(
            {
                "term": F.lower("search_title"),
                "location_key": F.lower("search_location"),
            }
        )
    )


def _prefilter_feed(feed: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Filter the feed to the overall time range of the runs, using predicate pushdown."""
    date_posted = F.col("date_posted")
    is_recent = date_posted.isNull() | (
        date_posted >= lookback_start_date(min(run_times), max(LOOKBACK_HOURS))
    )
    return feed.filter(is_recent & (F.col("listed_at") <= moment(max(run_times))))


def _ranked_lists(
    feed: DataFrame, searches: DataFrame, run_times: Sequence[datetime], limit: int
) -> DataFrame:
    postings = select_searchable(_prefilter_feed(feed, run_times), "site", "listed_at")
    terms = searches.select("term").distinct()
    title_matches = contains_join(
        postings, "title_key", terms, "term", spread_by=["posting_id"]
    )
    matched = (
        prefilter_by_keys(title_matches, searches, ["location_key", "term"])
        .withColumn("as_of", F.explode(F.array(*map(moment, sorted(set(run_times))))))
        .withColumn("hours_old", F.explode(F.lit(list(LOOKBACK_HOURS))))
    )
    recent_matches = filter_recent(matched, F.col("as_of"), F.col("hours_old"))
    return cap_per_search(recent_matches, limit, ["as_of", *_RANKED_LIST_KEY])


def _page_number(rank: Column) -> Column:
    """Return the zero-based page number for `rank`.

    Ranked lists are joined in pages of doubling size, so one user's very large cap does not
    increase the join cost for other users.
    """
    pages_before = F.floor((rank - 1) / _FIRST_PAGE_SIZE)
    return F.when(pages_before == 0, 0).otherwise(F.length(F.bin(pages_before)))
