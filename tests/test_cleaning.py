"""Tests for cleaning and ledger set operations, using manually computed expected results."""

from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postsieve.operators import cleaning, novelty
from postsieve.reports.collection import clean_stats
from postsieve.reports.runs import novelty_summary
from postsieve.reports.views import preview_top
from tests.helpers import DAY, MINIMAL_RESULTS_SCHEMA, bag, table, urls, values


@pytest.fixture
def rows(spark):
    days = [3, None, 5, 4, 2, 6, 7, 3, 1]
    keys = ["u/a", "u/b", "u/a", "u/b", None, None, "u/A", "u/c", "u/a?ref=x"]
    indexed_pairs = enumerate(zip(keys, days), start=1)
    records = [
        (seq, 1, url, day and date(2024, 1, day)) for seq, (url, day) in indexed_pairs
    ]
    return table(spark, MINIMAL_RESULTS_SCHEMA, records)


@pytest.fixture
def ledger(spark):
    return urls(spark, "u/a", "u/z", "u/a", None)


def test_dedup_keeps_first_row_per_url_and_treats_nulls_as_equal(rows):
    assert sorted(values(cleaning.dedup_keep_first(rows), "seq")) == [1, 2, 5, 7, 8, 9]


def test_drops_url_with_undated_first_row_and_breaks_sort_ties_by_url(rows):
    assert values(cleaning.sort_newest(cleaning.clean_batch(rows)), "seq") == [
        7,
        1,
        8,
        5,
        9,
    ]


def test_undated_rows_are_counted_after_deduplication(rows):
    assert values(clean_stats(rows, rows)) == [(1, 9, 3, 1, 5)]


def test_urls_match_exactly_and_null_url_is_always_new(rows, ledger):
    batch_df = cleaning.clean_batch(rows)
    new_df = novelty.unseen(batch_df, ledger)
    updated_ledger = novelty.advance_ledger(ledger, new_df)

    assert new_df.columns == rows.columns
    assert sorted(values(new_df, "seq")) == [5, 7, 8, 9]
    assert sorted(values(updated_ledger, "job_url")) == [
        "u/A",
        "u/a",
        "u/a?ref=x",
        "u/c",
        "u/z",
    ]
    assert values(novelty.unseen(batch_df, updated_ledger), "seq") == [5]
    assert values(novelty_summary(batch_df, ledger, rows)) == [(1, 5, 1, 4, 2, 5)]


def test_unseen_filter_does_not_deduplicate(rows, ledger):
    assert sorted(values(novelty.unseen(rows, ledger), "seq")) == [2, 4, 5, 6, 7, 8, 9]


def test_missing_date_column_skips_date_filter_and_preview_fills_nulls(rows):
    batch_df = cleaning.sort_newest(cleaning.clean_batch(rows.drop("date_posted")))
    assert values(preview_top(batch_df)) == [(None,) * 6] * 6


def test_union_aligns_columns_by_name_and_preserves_source_position(spark):
    first_df = table(spark, "job_url string, salary double", [("a", 1.5)])
    last_df = table(spark, "note string, job_url string", [("x", "b")])
    combined_df = cleaning.union_results([first_df, None, last_df])
    assert values(combined_df, "source_pos", "job_url", "salary", "note") == [
        (0, "a", 1.5, None),
        (2, "b", None, "x"),
    ]
    with pytest.raises(ValueError):
        cleaning.union_results([None])


def test_batch_label_preserves_timestamp_in_session_timezone_dst_gap(spark):
    labelled_df = cleaning.batch_label(
        urls(spark, "a"), "24h", datetime(2025, 3, 30, 2, 30, 59)
    )
    assert values(labelled_df, "batch_label") == ["jobs_24h_2025-03-30_02-30"]


_URL = st.sampled_from([None, "", "a", "A", "b", "c"])


@given(
    found=st.lists(
        st.tuples(st.integers(0, 3), _URL, st.sampled_from([DAY, None])), min_size=10
    ),
    seen=st.lists(_URL, max_size=3),
    partitions=st.integers(1, 5),
)
def test_single_pass_matches_processing_runs_sequentially(
    spark, found, seen, partitions
):
    indexed_rows = [(seq, *row) for seq, row in enumerate(found)]
    known_urls, expected = set(seen) - {None}, []
    for current_run_id in range(4):
        first_by_url = {}
        for seq, run_id, url, day in indexed_rows:
            if run_id == current_run_id:
                first_by_url.setdefault(url, (seq, day))
        new = {
            url: seq
            for url, (seq, day) in first_by_url.items()
            if day and url not in known_urls
        }
        expected += new.values()
        known_urls |= new.keys() - {None}

    shuffled_df = table(spark, MINIMAL_RESULTS_SCHEMA, indexed_rows).repartition(
        partitions
    )
    assert bag(novelty.new_postings(shuffled_df, urls(spark, *seen)), "seq") == Counter(
        expected
    )
