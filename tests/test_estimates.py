"""Test sketches against exact counts and models against held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postsieve.columns import FEED_SCHEMA
from postsieve.models import title_families
from postsieve.models.job_type import predict_job_types
from postsieve.models.posting_dates import estimate_dates
from postsieve.models.rewording import match_reworded
from postsieve.models.yield_forecast import backtest_last_run
from postsieve.operators import bloom, sketches
from postsieve.sources.tables import Tables
from tests.comparison import connect_duckdb
from tests.helpers import DAY, NOON, make_posting, results, table, urls, values

EARLIER = NOON - timedelta(days=20)
DELAYS_SQL = """
SELECT site, list_sort(list(floor(epoch(listed_at - date_posted::TIMESTAMP) / 60)))
FROM (SELECT DISTINCT * FROM board_postings) WHERE date_posted IS NOT NULL GROUP BY site"""


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_sql(folder: str, sql: str, **tables) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def url_sets(folder: str) -> tuple[set, dict[int, set]]:
    urls_by_run = defaultdict(set)
    for run_id, url in run_sql(folder, "SELECT run_id, job_url FROM search_results"):
        urls_by_run[run_id] |= {url} - {None}
    return {url for (url,) in run_sql(folder, "FROM seen_jobs")} - {None}, dict(
        sorted(urls_by_run.items())
    )


def make_numbered_urls(spark, start: int, stop: int, run_id: int = 0):
    return spark.range(start, stop).select(
        F.lit(run_id).alias("run_id"),
        F.format_string("https://b.example/%d", "id").alias("job_url"),
    )


def test_bloom_filter_is_compact_and_accurate_for_many_urls(spark):
    bloom_filter = bloom.build_bloom_filter(make_numbered_urls(spark, 0, 100_000))
    assert bloom_filter.count() * len(bloom_filter.columns) * 8 <= 4 * 100_000
    unseen_df = bloom.filter_definitely_unseen(
        make_numbered_urls(spark, 0, 200_000), bloom_filter
    )
    assert 99_900 < unseen_df.count() <= 100_000


def test_sketches_stay_accurate_at_high_cardinality(spark):
    null_url_df = table(spark, "run_id int, job_url string", [(0, None)])
    results_df = make_numbered_urls(spark, 0, 200_000, 1).union(
        make_numbered_urls(spark, 150_000, 300_000, 2)
    )
    results_df = results_df.union(null_url_df)
    (overlap,) = sketches.run_overlap(results_df).collect()
    assert overlap[2:] == pytest.approx((300_000, 50_000), abs=0.04 * 300_000)
    growth_df = sketches.ledger_growth(
        sketches.run_sketches(results_df), sketches.ledger_sketch(null_url_df)
    )
    assert values(growth_df, "est_total") == pytest.approx(
        [0, 200_000, 300_000], rel=0.05
    )


def test_finds_frequent_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    companies_df = spark.range(400_000).select(F.expr(company_expr).alias("company"))
    assert dict(values(sketches.frequent_companies(companies_df))) == {
        "": pytest.approx(2000, abs=400)
    }


def test_job_type_is_predicted_from_text_only(spark):
    training_examples = [("Cook Intern", "internship"), ("Head Cook", ""), ("Chef", "")]
    feed = [
        make_posting(n, "u", title=title, job_type=job_type, listed_at=EARLIER)
        for n, (title, job_type) in enumerate(training_examples)
    ]
    feed += [make_posting(7, "u", title="INTERN", job_type="other")] * 2 + [
        make_posting(8, "u", title=None)
    ]
    predictions_df = predict_job_types(table(spark, FEED_SCHEMA, feed), NOON)
    assert sorted(values(predictions_df, "posting_id", "predicted_type")) == [
        (7, "internship"),
        (8, ""),
    ]


def test_job_type_model_supports_many_classes(spark, as_if_large):
    def make_labeled_posting(posting_id: int, label: int, **overrides) -> dict:
        return make_posting(
            posting_id,
            "u",
            title=f"Cook k{label}",
            job_type=f"type {label}",
            **overrides,
        )

    feed = [make_labeled_posting(n, n, listed_at=EARLIER) for n in range(100)]
    feed += [make_labeled_posting(100 + n, n) for n in range(100)]
    predictions_df = predict_job_types(table(spark, FEED_SCHEMA, feed), NOON)
    assert predictions_df.filter("predicted_type = job_type").count() == 100


def test_ledger_growth_accumulates_across_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 3)
    run_sketches = sketches.run_sketches(
        results(spark, {10 * n: ["old", f"u{n}"] for n in range(8)})
    )
    growth_df = sketches.ledger_growth(
        run_sketches, sketches.ledger_sketch(urls(spark, "old"))
    )
    assert sorted(values(growth_df, "run_id", "est_total")) == [
        (10 * n, n + 2) for n in range(8)
    ]


def test_estimated_date_uses_site_delay_and_is_never_in_the_future(spark):
    delays = [
        ("slow", 4),
        ("slow", 4),
        ("slow", 9000),
        ("wrong", -50),
        (None, 4),
        ("late", 90),
    ]
    feed = [
        make_posting(
            n,
            "u",
            site=site,
            listed_at=EARLIER,
            date_posted=EARLIER.date() - timedelta(days),
        )
        for n, (site, days) in enumerate(delays)
    ]
    sites = [" SLOW", "wrong", "new", None, "late"]
    feed += [make_posting(10 + n, "u", site=site) for n, site in enumerate(sites)]
    estimates_df = estimate_dates(table(spark, FEED_SCHEMA, feed), NOON).orderBy(
        "posting_id"
    )
    assert [(DAY - day).days for day in values(estimates_df, "estimated_date")] == [
        4,
        0,
        4,
        4,
        90,
    ]


def test_backtest_excludes_target_run_from_training(spark):
    search_schema = "search_title string, search_location string"
    searches_df = table(spark, search_schema, [("cook", "Port"), ("new", "Port")])
    run_rows = [(1, EARLIER, 24), (2, NOON, 24)]
    runs_df = table(
        spark, "run_id long, started_at timestamp_ntz, hours_old int", run_rows
    )
    result_rows = [(1, "cook", "Port")] * 3 + [(2, "new", "Port")] * 50
    results_df = table(spark, f"run_id long, {search_schema}", result_rows)
    assert sorted(values(backtest_last_run(searches_df, results_df, runs_df))) == [
        ("cook", "Port", 0, pytest.approx(3)),
        ("new", "Port", 50, 0),
    ]


def test_titles_are_grouped_into_families_named_by_role(spark):
    expected = {
        "data engineer": [
            "Data Engineer",
            "Sr. Data Engineer (m/f/x)",
            "Big Data Engineer - Intake 2",
        ],
        "ux/ui designer": [" UX/UI Designer", "Lead UX/UI Designer, Payments"],
        "sr. test engineer": ["Sr. Test Engineer"],
        "vice head of research and development": [
            "Vice Head of Research and Development",
            "Acting Vice Head of Research and Development",
        ],
    }
    titles = [title for members in expected.values() for title in members] + [" ", None]
    feed_df = table(
        spark,
        FEED_SCHEMA,
        [make_posting(n, "u", title=t) for n, t in enumerate(titles)] * 2,
    )
    families_df = title_families.title_families(
        feed_df, table(spark, "search_title string", [("SR.",)])
    )

    assert dict(values(families_df, "title", "family")) == {
        title.strip().lower(): family
        for family, members in expected.items()
        for title in members
    }
    assert values(title_families.propose_titles(families_df, 2)) == [
        (1, "data engineer", 3, 3, 2),
        (2, "ux/ui designer", 2, 2, 2),
    ]


def test_reworded_postings_are_matched_without_apply_urls(spark):
    # Synthetic openings, each posted twice. Only the first half are linked by a shared apply URL.
    rng, feed = random.Random(4), []
    for opening in range(400):
        title = f"{rng.choice(['Junior', 'Senior'])} {rng.choice(['Cook', 'Baker', 'Porter'])}"
        company = f"Firm{rng.randrange(60)}"
        town = f"Town{rng.randrange(12)}"
        reworded = (
            title + rng.choice([" (m/f/x)", " - Urgent"]),
            f"{company.upper()}, Ltd.",
        )
        for variant, (title, company) in enumerate([(title, company), reworded]):
            fields = {
                "title": title,
                "company": company,
                "location": town,
                "apply_url": f"apply/{opening}" if opening < 200 else None,
                "description": f"Text {opening}" if rng.random() < 0.8 else None,
            }
            feed.append(
                make_posting(2 * opening + variant, f"u/{opening}/{variant}", **fields)
            )

    matches_df = match_reworded(table(spark, FEED_SCHEMA, feed))
    pairs = values(
        matches_df.filter("is_reworded AND posting_id >= 400"),
        "posting_id",
        "opening_id",
    )
    counts_by_correctness = Counter(a // 2 == b // 2 for a, b in pairs)
    assert counts_by_correctness[True] >= 0.9 * 200
    assert counts_by_correctness[False] <= 0.1 * counts_by_correctness[True]


def test_matching_recovers_masked_links_regardless_of_posting_ids(spark, sample_dir):
    def mask_sample(name: str, modulus: int):
        return F.when(F.hash(F.lit(name), "posting_id") % modulus != 0, F.col(name))

    # Masked apply URLs are used to measure recall, and masked descriptions to measure precision.
    masked_columns = {
        name: mask_sample(name, n)
        for name, n in (("apply_url", 3), ("description", 20))
    }
    feed_df = Tables(spark, sample_dir).feed.withColumns(masked_columns)
    matches_df = match_reworded(feed_df)
    sql = """
    WITH postings AS (
        SELECT DISTINCT posting_id, opening_id, b.job_url, nullif(b.apply_url, '') AS link,
               [lower(trim(b.title)), lower(trim(b.company))] AS wording,
               nullif(trim(b.description), '') AS text, shown.description IS NULL AS text_hidden
        FROM board_postings b JOIN matched USING (posting_id) JOIN shown USING (posting_id)
        WHERE trim(b.title) <> '' AND trim(b.company) <> ''
    )
    SELECT (
        SELECT avg((a.opening_id = b.opening_id)::INT) FROM postings a JOIN postings b USING (link)
        WHERE a.wording < b.wording AND a.job_url <> b.job_url
          AND b.posting_id IN (SELECT posting_id FROM shown WHERE apply_url IS NULL)
    ), (
        SELECT avg((a.text = b.text)::INT) FROM postings a JOIN postings b USING (opening_id)
        WHERE a.wording <> b.wording AND a.text_hidden
    )"""
    ((recall, precision),) = run_sql(sample_dir, sql, matched=matches_df, shown=feed_df)
    assert recall >= 0.85 and precision >= 0.85

    def collect_clusters(df, offset: int) -> set[frozenset]:
        clusters_df = df.groupBy("opening_id").agg(
            F.collect_list("posting_id").alias("ids")
        )
        return {
            frozenset(n - offset for n in ids) for ids in values(clusters_df, "ids")
        }

    shifted_matches_df = match_reworded(
        feed_df.withColumn("posting_id", F.col("posting_id") + 1)
    )
    assert collect_clusters(shifted_matches_df, 1) == collect_clusters(matches_df, 0)
