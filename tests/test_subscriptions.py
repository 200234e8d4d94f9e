"""Tests that multi-user search cycles are joined on the executors. All postings are synthetic."""

import random
from datetime import timedelta
from itertools import product

from postsieve.columns import FEED_SCHEMA
from postsieve.operators.saved_searches import collect_saved
from postsieve.plans.subscriptions import open_user_store, run_saved_searches
from postsieve.scratch import materialize
from postsieve.session import configured
from tests.helpers import NOON, make_posting, table
from tests.test_join_sides import max_broadcast_rows


def test_multi_day_hits_are_not_broadcast_and_are_reported_once(spark, tmp_path):
    feed = table(spark, FEED_SCHEMA, [make_posting(n, f"u{n}") for n in range(1000)])
    array_exprs = (
        "array('cook') AS titles",
        "array('port') AS locations",
        "array('indeed') AS sites",
    )
    numeric_exprs = ("id AS spec_id", "50 AS results_per_search", "168 AS hours_old")
    specs = materialize(
        spark.range(0, 30, 1, 1).selectExpr(*numeric_exprs, *array_exprs), "specs"
    )
    as_of_times = [NOON, NOON + timedelta(days=1)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        batches = collect_saved(feed, specs, as_of_times)
        assert len(batches.collect()) == 2 * 30 * 50
        assert max_broadcast_rows(batches) <= 1000
        report = run_saved_searches(
            open_user_store(spark, str(tmp_path)), feed, specs, as_of_times
        )
    assert (report.n_seen, report.n_new) == (1500, 1500)


def test_multi_day_ranked_lists_are_not_broadcast_for_small_feed(spark):
    feed = table(spark, FEED_SCHEMA, [make_posting(n, f"u{n}") for n in range(50)])
    array_exprs = ("array('c', 'co', 'cook') AS titles", "array('port') AS locations")
    numeric_exprs = ("id AS spec_id", "50 AS results_per_search", "168 AS hours_old")
    specs = spark.range(2).selectExpr(
        *numeric_exprs, *array_exprs, "array('indeed') AS sites"
    )
    as_of_times = [NOON + timedelta(days=days) for days in range(5)]
    batches = collect_saved(feed, specs, as_of_times)
    actual = [
        (r.spec_id, r.as_of, r.posting_id, r.search_title) for r in batches.collect()
    ]
    assert sorted(actual) == list(product(range(2), as_of_times, range(50), ["c"]))
    assert max_broadcast_rows(batches) <= 50


def test_postings_shared_by_many_users_are_sorted_in_small_partitions(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_posting(n, f"u{n}", description=rng.randbytes(20_000).hex())
        for n in range(50)
    ]
    array_exprs = (
        "array('cook') AS titles",
        "array('port') AS locations",
        "array('indeed') AS sites",
    )
    numeric_exprs = ("id AS spec_id", "50 AS results_per_search", "168 AS hours_old")
    feed = table(spark, FEED_SCHEMA, rows)
    specs = spark.range(10).selectExpr(*numeric_exprs, *array_exprs)
    store = open_user_store(spark, str(tmp_path))
    # Make AQE size partitions by bytes alone, as it does once there is enough data for every core.
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        report = run_saved_searches(store, feed, specs, [NOON])
    assert report.n_new == 500
    assert len(store.batches.read().inputFiles()) >= 4
