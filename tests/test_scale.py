"""Test that skew-handling operators give exact results and query plans have the expected shape."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.columns import FEED_SCHEMA, SEARCH_COLUMNS
from postsieve.operators import joins
from postsieve.operators.components import connected_components
from postsieve.operators.history import posting_versions
from postsieve.operators.joins import join_on, prefilter_by_keys, salted_join
from postsieve.operators.ranking import number_rows
from postsieve.operators.search import (
    SearchSpec,
    collect_batch,
    filter_recent,
    run_hits,
    search_match,
    tag_search,
)
from postsieve.operators.settings import contains_join
from postsieve.queries import cleaning, novelty, searches
from postsieve.scratch import write_table
from postsieve.session import configured
from postsieve.sources import segments
from postsieve.sources.daily_feed import DailyFeed
from postsieve.sources.tables import Tables
from tests.helpers import DAY, NOON, bag, make_posting, results, table, urls, values


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_bytes_written(collected_df: DataFrame) -> int:
    """Return the total shuffle bytes written by an already collected DataFrame's plan."""
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    n_bytes = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            n_bytes += node.metrics().apply("shuffleBytesWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return n_bytes


@pytest.fixture
def skewed(spark):
    keys = ["hot", None] * 400 + [f"k{n}" for n in range(400)]
    return table(spark, "id long, key string", list(enumerate(keys)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how, null_safe):
    lookup_df = table(
        spark, "key string, value int", [("hot", 1), ("hot", 2), (None, 3), ("k1", 4)]
    )
    salted_df = salted_join(
        skewed, lookup_df, ["key"], how, spread_by=["id"], null_safe=null_safe
    )
    assert bag(salted_df) == bag(
        join_on(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = salted_join(
        skewed, skewed.select("key").distinct(), ["key"], "left", spread_by=["id"]
    )
    partition_sizes = bag(joined_df.select(F.spark_partition_id())).values()
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_row_numbers_are_contiguous_across_partitions(skewed, as_if_large):
    global_numbers = values(number_rows(skewed, [F.desc("id")], "n"), "id", "n")
    assert sorted(global_numbers) == [(row_id, 1200 - row_id) for row_id in range(1200)]
    per_key_numbers = values(
        number_rows(skewed, ["id"], "n", within=["key"]), "id", "n"
    )
    assert sorted(per_key_numbers) == [
        (n, n // 2 + 1 if n < 800 else 1) for n in range(1200)
    ]


def test_contains_join_matches_brute_force_substring_search(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices("ab%🌱", k=rng.randrange(9))) for _ in range(60)),
    ]
    terms = ["".join(rng.choices("ab%🌱", k=rng.randrange(1, 5))) for _ in range(30)]
    terms += ["", "ab", "ab"]
    texts_df = table(spark, "id long, text string", list(enumerate(texts)))
    terms_df = table(spark, "term string", [(term,) for term in [*terms, None]])
    matches_df = contains_join(texts_df, "text", terms_df, "term", spread_by=["id"])
    assert bag(matches_df, "text", "term") == Counter(
        (text, term) for text in texts[1:] for term in terms if term in text
    )


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    nodes = random.Random(2).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components = defaultdict(list)
    for node, label in values(
        connected_components(table(spark, "a long, b long", edges))
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, pair))
    )
    assert all(label in members for label, members in components.items())


def test_posting_versions_handles_url_spanning_many_partitions(spark, as_if_large):
    titles = (
        ["Cook"] * 150 + [None] * 2 + ["Cook", "Chef"] * 40 + ["Chef"] * 90 + [None]
    )
    times = [NOON + timedelta(hours=n // 2) for n in range(len(titles))]
    feed = [
        make_posting(n, "hot", title=title, listed_at=times[n])
        for n, title in enumerate(titles)
    ]
    start_indices = [
        next(group) for _, group in groupby(range(len(titles)), titles.__getitem__)
    ]
    end_times = [*(times[start] for start in start_indices[1:]), None]

    versions_df = posting_versions(table(spark, FEED_SCHEMA, feed[::-1] + feed[:9]))
    assert sorted(values(versions_df, "version_no", "posting_id", "valid_to")) == [
        (version_no, *version)
        for version_no, version in enumerate(zip(start_indices, end_times), start=1)
    ]


def test_deduplication_applies_group_limit_before_its_only_shuffle(spark, sample_dir):
    plan = get_executed_plan(cleaning.first_row_per_url(spark, sample_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_posting_trend_prunes_description_column(spark, sample_dir):
    assert "description" not in get_executed_plan(
        novelty.posting_trend(spark, sample_dir)
    )


def test_site_and_date_filters_are_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(site" in get_executed_plan(
        searches.feed_on_searched_sites(spark, sample_dir)
    )
    assert "IsNull(date_posted)" in get_executed_plan(
        searches.feed_of_last_day(spark, sample_dir)
    )


def test_large_ledger_is_not_shuffled_for_small_batch(spark, sample_dir, as_if_large):
    tables = Tables(spark, sample_dir)
    filtered_df = prefilter_by_keys(tables.seen, tables.feed, ["job_url"])
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert filtered_df.count() < tables.seen.count() / 2


def test_prefilter_handles_over_a_million_keys_without_shuffling_table(
    spark, as_if_large
):
    large_df = spark.range(6_000_000).selectExpr("id", "id AS block", "id AS word_0")
    keys_df = spark.range(0, 6_000_000, 5).select(F.col("id").cast("int"))
    filtered_df = prefilter_by_keys(large_df, keys_df, ["id"])
    assert filtered_df.columns == large_df.columns
    assert (
        "Exchange"
        not in get_executed_plan(filtered_df).partition("BroadcastExchange")[0]
    )
    counts_by_match = dict(values(filtered_df.groupBy(F.col("id") % 5 == 0).count()))
    assert (
        counts_by_match[True] == 1_200_000 and counts_by_match[False] < 4_800_000 / 100
    )


def test_prefiltered_ledger_excludes_only_seen_urls(
    spark, store, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_NARROWING_KEYS", 0)
    store.ledger.absorb(urls(spark, "a", "b", ""))
    unseen_df = store.ledger.unseen(results(spark, {1: ["a", "c", None, ""]}))
    assert bag(unseen_df, "job_url") == Counter(["c", None])


def test_compacted_ledger_is_never_shuffled(spark, store, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 0)
    monkeypatch.setattr(segments, "MAX_LOOKUP_ROWS", 0)
    store.ledger.absorb(urls(spark, "a", "b"))
    store.ledger.compact(n_buckets=8)
    unseen_df = store.ledger.unseen(results(spark, {1: ["a", "c"]}))
    batch_side, ledger_side = get_executed_plan(unseen_df).split("LocalTableScan")
    assert "Exchange" in batch_side and "Exchange" not in ledger_side
    assert values(unseen_df, "job_url") == ["c"]


def test_daily_run_scans_only_recent_and_null_date_partitions(spark, tmp_path):
    days = [None, *(DAY - timedelta(days=n) for n in range(-1, 30))]
    rows = [
        make_posting(n, f"u{n}", date_posted=day, rating=n)
        for n, day in enumerate(days)
    ]
    full_df = table(spark, f"{FEED_SCHEMA}, rating int", rows)
    feed = DailyFeed(spark, str(tmp_path))
    feed.add(full_df.filter("date_posted IS NULL"))
    assert values(feed.recent(NOON, 24), "date_posted") == [None]
    feed.add(full_df.union(full_df))

    recent_df = feed.recent(NOON, 24)
    spec = SearchSpec.from_lists(spark, ["cook"], ["Port"])
    scanned_partitions = {
        Path(file).parent.name
        for file in run_hits(recent_df, spec, NOON, 24).inputFiles()
    }
    assert scanned_partitions == {
        f"date_posted={day}" for day in (*days[2:4], "__HIVE_DEFAULT_PARTITION__")
    }
    assert bag(recent_df, *full_df.columns) == bag(filter_recent(full_df, NOON, 24))
    assert bag(feed.read(), *full_df.columns) == bag(full_df)


@pytest.mark.parametrize("max_hashes", [joins.MAX_NARROWING_KEYS, 0])
def test_only_descriptions_of_search_hits_are_shuffled(
    spark, tmp_path, as_if_large, monkeypatch, max_hashes
):
    monkeypatch.setattr(joins, "MAX_NARROWING_KEYS", max_hashes)
    rng = random.Random(1)
    rows = [
        make_posting(n, f"u{n}", description=rng.randbytes(500).hex())
        for n in range(3000)
    ]
    feed_df = write_table(table(spark, FEED_SCHEMA, rows), str(tmp_path / "feed"))
    batch_df = collect_batch(
        feed_df, SearchSpec.from_lists(spark, ["cook"], ["Port"]), NOON, 24
    )
    assert sorted(row.posting_id for row in batch_df.collect()) == list(range(20))
    assert shuffle_bytes_written(batch_df) < 40 * 1000


def test_ten_thousand_titles_match_exactly_with_small_shuffle(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(300)]
    terms = {" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(12_500)}
    texts = [
        f"senior {term} {rng.choice(words)}" for term in rng.sample(sorted(terms), 1000)
    ]
    texts_df = table(spark, "text string", zip(texts))
    terms_df = table(spark, "term string", zip(terms))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = contains_join(
            texts_df, "text", terms_df, "term", spread_by=["text"]
        )
        actual = Counter(map(tuple, matches_df.collect()))
    assert len(terms) > 10_000
    assert actual == Counter(
        (text, term) for text in texts for term in terms if term in text
    )
    assert shuffle_bytes_written(matches_df) < 10 * sum(map(len, texts))


def test_search_match_overwrites_existing_search_tags(spark):
    feed_df = tag_search(
        table(spark, FEED_SCHEMA, [make_posting(1, "a")]), "older", "search"
    )
    assert values(feed_df, *SEARCH_COLUMNS) == [("older", "search")]
    hits_df = search_match(
        feed_df, SearchSpec.from_lists(spark, ["COOK", "ok", "baker"], ["port"])
    )
    assert sorted(values(hits_df, *SEARCH_COLUMNS)) == [
        ("COOK", "port"),
        ("ok", "port"),
    ]


@pytest.mark.parametrize(
    "query",
    [searches.weekly_batch, searches.saved_search_batches, searches.search_yield],
)
def test_search_plans_avoid_nested_loop_joins_and_python_udfs(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))
