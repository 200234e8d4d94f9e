"""Test the top-k as-of join against a full rerank at each timestamp."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from postsieve.operators.as_of import join_top_candidates_as_of
from tests.helpers import table, values

# Half-hour steps from this date include the DST gap in the session time zone.
START = datetime(2025, 3, 30)
CAP = 3


def half_hours(n: int) -> datetime:
    return START + timedelta(minutes=30 * n)


def assert_matches_full_rerank(
    spark, rows: list[tuple], run_times: list[datetime | None]
) -> None:
    joined = join_top_candidates_as_of(
        table(spark, "id long, town string, listed_at timestamp_ntz", rows),
        table(
            spark, "run_id long, started_at timestamp_ntz", list(enumerate(run_times))
        ),
        ["town"],
        ["id"],
        CAP,
        known_from="listed_at",
        at="started_at",
    )
    candidate_ids = defaultdict(list)
    eligible_ids = defaultdict(list)
    for run_id, town, row_id in values(joined, "run_id", "town", "id"):
        candidate_ids[run_id, town].append(row_id)
    for run_id, started_at in enumerate(run_times):
        for row_id, town, listed_at in rows:
            if started_at and listed_at and listed_at <= started_at:
                eligible_ids[run_id, town].append(row_id)
    assert candidate_ids.keys() == eligible_ids.keys()
    for key, ids in candidate_ids.items():
        assert sorted(ids)[:CAP] == eligible_ids[key][:CAP] and set(ids) <= set(
            eligible_ids[key]
        )
        assert len(ids) == len(set(ids)) <= CAP * math.log2(2 * len(run_times))


@pytest.mark.parametrize("n_moments", [0, 1, 8, 37])
def test_as_of_join_includes_top_k_and_excludes_future_rows(spark, n_moments):
    rng = random.Random(n_moments)
    run_times = [
        half_hours(n) for n in [5, 6, 900, *rng.sample(range(7, 200), 40)][:n_moments]
    ]
    listing_times = [
        None,
        datetime(1970, 1, 1),
        *run_times,
        *map(half_hours, range(-60, 1000, 9)),
    ]
    rows = [
        (n, rng.choice(["Port", "Hill", None]), rng.choice(listing_times))
        for n in range(400)
    ]
    assert_matches_full_rerank(spark, rows, [*run_times, *run_times[:1], None])


def test_join_fan_out_is_bounded_for_rows_listed_in_reverse_rank_order(
    spark, as_if_large
):
    rows = [(n, "Port", half_hours(2000 - n)) for n in range(3000)]
    assert_matches_full_rerank(spark, rows, [half_hours(n) for n in range(0, 2000, 4)])
