"""Tests for report queries on small inputs with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from postsieve.queries import cycles, files, history, novelty, openings, searches
from postsieve.queries.common import AS_OF
from tests.helpers import DAY, NOON, bag, make_posting
from tests.odd_tables import SCHEMAS, write_tables

SETTINGS = {
    "search_titles": [(1, "cook"), (2, "head")],
    "search_locations": [(1, "port")],
    "search_sites": [(1, "indeed"), (2, "glassdoor")],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables. Rows are tuples or dicts with a subset of the columns."""

    def run_query(query, *columns: str, **tables: list) -> Counter:
        def to_tuple(name: str, row) -> tuple:
            return tuple(map(row.get, SCHEMAS[name])) if isinstance(row, dict) else row

        rows_by_table = {
            name: [to_tuple(name, row) for row in rows] for name, rows in tables.items()
        }
        write_tables(tmp_path, SETTINGS | rows_by_table)
        return bag(query(spark, str(tmp_path)), *columns)

    return run_query


def make_results(*rows: tuple) -> list[dict]:
    """Build search results from (run_id, urls[, column overrides]) tuples.

    If urls is a string, each character is treated as a separate URL.
    """
    defaults = {"search_title": "cook", "search_location": "port"}
    hits = [
        (run_id, url, dict(*overrides))
        for run_id, urls, *overrides in rows
        for url in urls
    ]
    return [
        make_posting(0, url, seq=seq, run_id=run_id, **defaults | overrides)
        for seq, (run_id, url, overrides) in enumerate(hits)
    ]


def days_ago(n: int) -> date:
    return DAY - timedelta(days=n)


def make_run(
    run_id: int, n_days_ago: int, lookback_hours: int = 24
) -> tuple[int, datetime, int]:
    return run_id, NOON - timedelta(days=n_days_ago), lookback_hours


def test_search_hits_are_capped_at_20(answer):
    feed = [
        make_posting(0, "undated", date_posted=None),
        make_posting(1, "older", date_posted=days_ago(1)),
    ]
    feed += [make_posting(n, "same") for n in range(2, 23)]
    hits = answer(
        searches.capped_search_hits, "hit_rank", "posting_id", board_postings=feed
    )
    assert hits == Counter((rank, rank + 1) for rank in range(1, 21))


def test_lookback_covers_whole_days_and_excludes_postings_listed_after_as_of(answer):
    days = [days_ago(2), days_ago(1), DAY, days_ago(-1), None]
    feed = [make_posting(n, "u", date_posted=day) for n, day in enumerate(days)]
    feed += [
        make_posting(5 + n, "u", listed_at=AS_OF + timedelta(microseconds=n))
        for n in (0, 1)
    ]
    recent_ids = answer(searches.feed_of_last_day, "posting_id", board_postings=feed)
    assert recent_ids == Counter([1, 2, 4, 5])


def test_cap_losses(answer):
    feed = [make_posting(n, f"u{n}") for n in range(20)]
    feed += [
        make_posting(20, "u0"),
        make_posting(21, "lost"),
        make_posting(22, "lost"),
        make_posting(23, None),
    ]
    feed += [make_posting(24, "kept by the other search", title="Head Cook")]
    losses = answer(searches.cap_losses, board_postings=feed)
    assert losses == Counter([(1, 1, "cook", "port", 25, 5, 1)])


def test_failed_search_recovery(answer):
    runs = [
        make_run(1, 9),
        make_run(2, 8),
        make_run(4, 3, 168),
        make_run(5, 2),
        make_run(7, 2, 168),
    ]
    runs.append(make_run(8, 0, 168))
    failed_searches = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (4, "a"),
        (8, "a"),
        (2, "b"),
        (3, "b"),
    ]
    errors = [(run_id, title, "port", None) for run_id, title in failed_searches]
    columns = ("run_id", "search_title", "next_ok_run_id", "covering_run_id")
    tables = {"scrape_runs": runs, "search_errors": errors}
    assert answer(searches.failed_search_recovery, *columns, **tables) == Counter(
        [
            (1, "a", 5, None),
            (2, "a", 5, 7),
            (4, "a", 5, None),
            (8, "a", None, None),
            (2, "b", 4, 4),
        ]
    )


def test_feed_coverage(answer):
    feed = [make_posting(n, url) for n, url in enumerate("srum")]
    feed += [
        make_posting(4, "g", site="glassdoor"),
        make_posting(5, "n", title="Baker"),
        make_posting(6, None),
    ]
    feed += [make_posting(7, "n", site="other")]
    results = make_results((1, "sr"), (1, "u", {"date_posted": None}), (1, "u"))
    tables = {"board_postings": feed, "search_results": results, "seen_jobs": [("s",)]}
    assert dict(
        list(answer(searches.feed_coverage, "job_url", "outcome", **tables))
    ) == {
        "s": "already_seen",
        "r": "reported",
        "u": "dropped_undated",
        "g": "site_not_searched",
        "m": "missed",
        "n": "no_matching_search",
    }


def make_results_by_title(**urls_by_title: str) -> list[dict]:
    return make_results(
        *((1, urls, {"search_title": title}) for title, urls in urls_by_title.items())
    )


def test_greedy_title_cover(answer):
    results = make_results_by_title(w="abc", x="abcd", y="de", z="ee")
    cover = answer(searches.greedy_title_cover, search_results=results)
    assert cover == Counter([("port", 1, "x", 4, 4), ("port", 2, "y", 1, 5)])


def test_title_overlap(answer):
    overlap = answer(
        searches.title_overlap,
        search_results=make_results_by_title(x="abcc", y="bcd", z="e"),
    )
    assert overlap == Counter([("x", "y", 3, 3, 2, 0.5)])


def test_site_overlap(answer):
    listings = [("a", "Acme", 1), ("b", " ACME", 2), ("a", "Acme", 3), ("a", "Bolt", 1)]
    listings += [("b", "Bolt", 1), ("a", None, 1), ("b", None, 2), (None, "Acme", 0)]
    feed = [
        make_posting(
            n, "u", site=site, company=company, listed_at=NOON + timedelta(hours=hour)
        )
        for n, (site, company, hour) in enumerate(listings)
    ]
    assert answer(openings.site_overlap, board_postings=feed) == Counter(
        [("a", "b", 2, 1, 0)]
    )


def test_run_to_run_diff(answer):
    runs = [make_run(1, 3), make_run(2, 2, 168), make_run(3, 1), make_run(4, 0)]
    results = make_results(
        (1, "abc"), (2, "x"), (3, ["a", "d", None]), (3, "b", {"title": "Chef"})
    )
    diff = answer(history.run_to_run_diff, scrape_runs=runs, search_results=results)
    assert diff == Counter([(3, 1, 1, 2, 1, 1), (4, 3, 0, 0, 0, 3)])


def test_catch_up_gain(answer):
    runs = [make_run(1, 3), make_run(2, 0, 168), make_run(3, 0), make_run(4, 0, 168)]
    ages = {"a": 3, "b": 4, "c": 5, "d": 0, "s": 3}
    results = make_results(
        *((2, url, {"date_posted": days_ago(age)}) for url, age in ages.items())
    )
    tables = {"scrape_runs": runs, "search_results": results, "seen_jobs": [("s",)]}
    assert answer(novelty.catch_up_gain, **tables) == Counter(
        [(2, 4, 2, 2), (4, 0, 0, 0)]
    )


def test_discovery_lag(answer):
    results = make_results(
        (1, "a", {"date_posted": days_ago(-1)}),
        (1, "bcd", {"date_posted": days_ago(2)}),
        (1, "e", {"site": None}),
        (2, "bz"),
    )
    assert answer(
        novelty.discovery_lag, scrape_runs=[make_run(1, 0)], search_results=results
    ) == {
        ("indeed", -1, 1, 0.25): 1,
        ("indeed", 2, 3, 1.0): 1,
        (None, 0, 1, 1.0): 1,
    }


def test_csv_header_drift(answer):
    later = NOON + timedelta(days=1)
    csv_files = [
        ("raw/jobs_1.csv", NOON, "job_url,pay,pay\na,,5\nb,7"),
        ("raw/jobs_2.csv", later, ",Pay,job_url"),
        ("raw/jobs_3.csv", later, 'job_url,cut\n"a'),
    ]
    assert answer(files.csv_header_drift, csv_files=csv_files) == {
        ("job_url", 2, 0, 1, 3, 2, NOON, later): 1,
        ("pay", 1, 1, 2, 2, 1, NOON, NOON): 1,
        ("Pay", 1, 1, 2, 2, 0, later, later): 1,
    }


def test_url_presence_spells(answer):
    results = make_results((1, "aa"), (5, "ab"), (6, [None]), (9, "a"))
    intervals = answer(history.url_presence_spells, search_results=results)
    assert intervals == Counter(
        [("a", 1, 1, 5, 2, 3), ("a", 2, 9, 9, 1, 1), ("b", 1, 5, 5, 1, 1)]
    )


def test_ledger_expiry_cost(answer):
    runs = [make_run(1, 5), make_run(2, 4), make_run(3, 0)]
    results = make_results((1, "abc"), (2, "ab"), (3, "ac"))
    cost = answer(history.ledger_expiry_cost, scrape_runs=runs, search_results=results)
    assert cost == Counter([(1, 2, 2), (4, 1, 1), (5, 1, 0)])


def test_unseen_openings(answer):
    feed = [
        make_posting(1, "a", apply_url="x", date_posted=None),
        make_posting(2, "b", apply_url="x", company="Acme"),
        make_posting(3, "c", company="ACME "),
        make_posting(4, "d", apply_url="y"),
        make_posting(5, "s", apply_url="y"),
        make_posting(6, "e", apply_url=""),
        make_posting(7, "f", apply_url="", date_posted=None),
    ]
    tables = {"board_postings": feed, "seen_jobs": [("s",)]}
    unseen = answer(openings.unseen_openings, "posting_id", "n_urls", **tables)
    assert unseen == Counter([(2, 3), (6, 1)])


URL_VARIANT_TABLES = {
    "search_results": make_results(
        (1, ["x/1/", "x?id=2&utm_a", "X?id=2", "x?id=3"]), (2, ["x?id=3#b"])
    ),
    "seen_jobs": [(" X/1?utm_z",)],
}


def test_url_variant_groups(answer):
    assert answer(openings.url_variant_groups, **URL_VARIANT_TABLES) == Counter(
        [
            ("x/1", 2, 1, " X/1?utm_z"),
            ("x?id=2", 2, 0, "X?id=2"),
            ("x?id=3", 2, 0, "x?id=3"),
        ]
    )


def test_unseen_by_canonical_url(answer):
    unseen = answer(
        openings.unseen_by_canonical_url, "run_id", "job_url", **URL_VARIANT_TABLES
    )
    assert unseen == Counter([(1, "x?id=2&utm_a"), (1, "x?id=3")])


LONG_BEFORE = NOON - timedelta(days=30)
COLLECTION_TABLES = {
    "scrape_runs": [
        make_run(1, 5),
        make_run(2, 0),
        make_run(3, 0, 168),
        make_run(4, 0, 48),
    ],
    "board_postings": [
        make_posting(1, "old", date_posted=days_ago(6), listed_at=LONG_BEFORE),
        make_posting(2, "listed late", date_posted=days_ago(5)),
        make_posting(3, "hidden", title="Head Baker"),
        make_posting(4, "hidden", date_posted=None),
        make_posting(5, "today"),
    ],
}


def test_collect_batches(answer):
    assert answer(
        cycles.collect_batches, "batch_label", "job_url", **COLLECTION_TABLES
    ) == Counter(
        [("jobs_24h_2025-03-28_12-00", "old"), ("jobs_24h_2025-04-02_12-00", "today")]
        + [
            ("jobs_168h_2025-04-02_12-00", url)
            for url in ("old", "listed late", "today")
        ]
    )


COUNT_COLUMNS = (
    "run_id",
    "n_empty_searches",
    "n_found",
    "n_duplicates",
    "n_undated",
    "n_seen",
    "n_new",
)


def test_run_cycle_log(answer):
    assert answer(cycles.run_cycle_log, *COUNT_COLUMNS, **COLLECTION_TABLES) == Counter(
        [(1, 1, 1, 0, 0, 0, 1), (2, 0, 3, 1, 1, 0, 1), (3, 0, 5, 1, 1, 2, 1)]
    )


def test_undated_posting_is_counted_until_20_lower_ids_are_listed(answer):
    feed = [make_posting(n, f"u{n}", date_posted=None) for n in range(20)]
    feed.append(make_posting(99, "u0", date_posted=None, listed_at=LONG_BEFORE))
    runs = [make_run(1, 5), make_run(2, 0)]
    log = answer(
        cycles.run_cycle_log, *COUNT_COLUMNS, scrape_runs=runs, board_postings=feed
    )
    assert log == Counter([(1, 1, 1, 0, 1, 0, 0), (2, 1, 20, 0, 20, 0, 0)])


def test_postings_are_tagged_with_every_matching_search(answer):
    feed = [
        make_posting(1, "a", title="Head Cook"),
        make_posting(1, "a", title="Head Cook"),
        make_posting(2, "b", location="BAY"),
        make_posting(3, "c", title="Waiter"),
    ]
    columns = ("posting_id", "search_title", "search_location")
    tables = {"board_postings": feed, "search_locations": [(1, "port"), (2, "Bay")]}
    assert answer(searches.tagged_postings, *columns, **tables) == Counter(
        [(1, "cook", "port"), (1, "head", "port"), (2, "cook", "Bay")]
    )
