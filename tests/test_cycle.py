"""Tests for pipeline runs against a store: outputs, failure recovery and idempotency."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from postsieve import filesystem
from postsieve.columns import FEED_SCHEMA
from postsieve.errors import MissingInputError, MissingLedgerError, InvalidFileError
from postsieve.operators.cleaning import clean_runs
from postsieve.operators.search import SearchSpec
from postsieve.plans import cycle, subscriptions, summaries
from postsieve.plans.current_postings import CurrentPostings
from postsieve.plans.publish import publish_runs
from postsieve.plans.rebuild import History, absorb_history
from postsieve.plans.retry import retry_searches
from postsieve.sources import compacting_table
from postsieve.sources.ledger import Ledger
from postsieve.sources.store import Store
from tests.helpers import (
    DAY,
    NOON,
    Stopped,
    bag,
    files,
    make_posting,
    results,
    stop,
    table,
    urls,
    values,
)

RUNS_SCHEMA = "run_id long, started_at timestamp_ntz, hours_old int"


@pytest.fixture
def spec(spark):
    return SearchSpec.from_lists(
        spark, ["cook", "baker"], ["PORT"], ["indeed", "glassdoor"]
    )


def read_reported_urls(store: Store) -> Counter:
    return bag(store.reports.read(), "run_id", "job_url")


def test_cycle_writes_batch_report_and_ledger_idempotently(spark, store, spec):
    job_urls = ["in ledger", "in file", "in bad file", None]
    rows = [make_posting(n, url, rating=n) for n, url in enumerate(job_urls)]
    feed_df = table(spark, f"{FEED_SCHEMA}, rating int", rows)
    raw = {
        "raw/jobs_1.csv": "job_url\nin file",
        "raw/jobs_2.csv": "job_url\nin bad file\nx,y",
    }
    history = History(files(spark, raw), urls(spark, "in ledger"))

    for _attempt in range(2):
        report = cycle.run_cycle(store, feed_df, spec, cycle.Run(7, NOON, 24), history)
        assert (report.n_total, report.n_seen, report.n_new) == (4, 2, 2)

    count_cols = (
        "n_empty_searches",
        "n_found",
        "n_duplicates",
        "n_undated",
        "n_seen",
        "n_new",
    )
    assert values(store.run_records(), *count_cols) == [(1, 4, 0, 0, 2, 2)]
    search_counts = values(store.search_counts.read(), "search_title", "n_found")
    assert sorted(search_counts) == [("baker", 0), ("cook", 4)]
    assert bag(store.batches.read(), "batch_label") == {"jobs_24h_2025-04-02_12-00": 4}
    assert bag(store.reports.read(), "job_url", "rating", "batch_label") == {
        ("in bad file", 2, "jobs_new_2025-04-02_12-00"): 1,
        (None, 3, "jobs_new_2025-04-02_12-00"): 1,
    }
    assert bag(store.ledger.entries()) == Counter(
        [("in ledger", None), ("in file", None), ("in bad file", 7)]
    )


def test_run_without_results_writes_empty_batch_and_report(spark, store, spec):
    report = cycle.run_cycle(
        store, table(spark, FEED_SCHEMA, []), spec, cycle.Run(1, NOON, 168)
    )
    assert report.n_total == 0
    assert store.batches.read([1]).isEmpty() and store.reports.read([1]).isEmpty()
    assert cycle.unfinished_runs(store) == []
    labels = ("jobs_168h_2025-04-02_12-00", "jobs_new_2025-04-02_12-00")
    assert values(store.run_records()) == [(1, NOON, 168, *labels, 2, 0, 0, 0, 0, 0)]


def test_run_rejects_invalid_lookback_window():
    with pytest.raises(ValueError, match="look-back"):
        cycle.Run(1, NOON, 48)


def test_filtering_requires_ledger_and_batch(store):
    with pytest.raises(MissingLedgerError):
        cycle.emit_new(store)
    absorb_history(store)
    assert store.ledger.entries().isEmpty()
    with pytest.raises(MissingInputError):
        cycle.emit_new(store)


@pytest.mark.parametrize(
    "owner, step",
    [(Store, "write_new_batch"), (Ledger, "record"), (filesystem, "make_folder")],
)
def test_run_interrupted_between_writes_resumes_with_same_report(
    spark, store, owner, step
):
    store.ledger.absorb(urls(spark, "old"))
    cycle.backfill(store, results(spark, {1: ["old", "a"]}))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        cycle.backfill(store, results(spark, {2: ["a", "b", "b", None]}))

    reopened_store = Store(spark, store.root)
    assert cycle.unfinished_runs(reopened_store) == [2]
    assert cycle.resume(reopened_store).n_new == 2
    assert cycle.resume(reopened_store) is None
    cycle.emit_new(reopened_store)
    assert read_reported_urls(reopened_store) == Counter(
        [(1, "a"), (2, "b"), (2, None)]
    )
    assert bag(reopened_store.ledger.entries()) == Counter(
        [("old", None), ("a", 1), ("b", 2)]
    )


def test_interrupted_run_postings_are_reported_once_after_rebuild_and_later_run(
    spark, store
):
    absorb_history(store)
    store.write_raw_batch(results(spark, {1: ["only 1", "1 and 3"]}), [1])
    cycle.write_report(
        store, store.write_raw_batch(results(spark, {2: ["2 and 3"]}), [2])
    )

    absorb_history(store)
    cycle.backfill(store, results(spark, {3: ["1 and 3", "2 and 3"]}))
    cycle.resume(store)
    assert read_reported_urls(store) == Counter(
        [(1, "only 1"), (2, "2 and 3"), (3, "1 and 3")]
    )


def test_missing_ledger_is_rebuilt_from_stored_runs(spark, store, tmp_path):
    store.ledger.absorb(urls(spark, "old"))
    cycle.backfill(store, results(spark, {1: ["old", "a"], 2: ["a", "b", None]}))
    store.ledger = Ledger(spark, str(tmp_path / "replacement"))
    absorb_history(store)
    assert bag(store.ledger.entries()) == Counter([("old", None), ("a", 1), ("b", 2)])


def test_backfill_is_idempotent_and_never_removes_ledger_entries(spark, store):
    absorb_history(store)
    for _attempt in range(2):
        cycle.backfill(
            store, results(spark, {1: ["a", None], 2: ["a"], 3: ["a", "b", None]})
        )
        assert read_reported_urls(store) == Counter(
            [(1, "a"), (1, None), (3, "b"), (3, None)]
        )
    cycle.backfill(store, results(spark, {1: ["c"]}))
    assert bag(store.ledger.entries()) == Counter([("a", 1), ("b", 3), ("c", 1)])


def test_compacted_ledger_produces_same_reports_after_catalog_reset(spark, store):
    store.ledger.absorb(urls(spark, "old"))
    cycle.backfill(store, results(spark, {1: ["old", "a"]}))
    store.ledger.compact(n_buckets=3)
    for catalog_table in spark.catalog.listTables(pattern="ledger_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    cycle.backfill(store, results(spark, {2: ["old", "a", "b"]}))
    cycle.backfill(store, results(spark, {1: ["old", "a"], 3: ["b", "c"]}))
    assert read_reported_urls(store) == Counter([(1, "a"), (2, "b"), (3, "c")])
    assert bag(store.ledger.entries()) == Counter(
        [("old", None), ("a", 1), ("b", 2), ("c", 3)]
    )


def test_store_results_preserves_extra_columns_and_allows_missing_date_column(
    spark, store, caplog
):
    schema = "seq long, run_id long, job_url string, note string"
    results_df = table(spark, schema, [(1, 1, "a", "x"), (2, 1, "a", "y")])
    with caplog.at_level("INFO", "postsieve"):
        stored = cycle.store_results(
            store, results_df, table(spark, RUNS_SCHEMA, [(2, NOON, 24)])
        )
    assert stored.ids == [1, 2]
    assert values(stored.rows, "note", "batch_label") == [("x", None)]
    assert "run 1: 2 rows in, 1 duplicates, 0 undated, 1 kept" in caplog.messages


def test_live_search_results_are_tagged_and_failures_are_logged(spark, store):
    # Fake job board client: times out for "Down", returns nothing for "baker", else returns rows.
    def fake_client(title, location, sites, limit, hours):
        if location == "Down":
            raise TimeoutError("no answer")
        if title == "baker":
            return None
        postings = {
            "job_url": ["both", title, "undated"],
            "date_posted": [DAY, DAY, float("nan")],
        }
        return pd.DataFrame(postings).assign(site=f"{sites} {limit} {hours}", unknown=1)

    titles = ["cook", "baker", "chef"]
    sites = ["glassdoor", "x"]
    spec = SearchSpec.from_lists(spark, titles, ["Port", "Down"], sites)
    report = cycle.run_cycle(store, fake_client, spec, cycle.Run(1, NOON, 24))

    assert sorted(values(report.rows, "job_url", "search_title", "site")) == [
        ("both", "cook", "['x'] 20 24"),
        ("chef", "chef", "['x'] 20 24"),
        ("cook", "cook", "['x'] 20 24"),
    ]
    count_cols = ("n_empty_searches", "n_found", "n_duplicates", "n_undated")
    assert values(store.run_records(), *count_cols) == [(4, 6, 2, 1)]
    assert values(report.rows, "extra_columns") == [{"unknown": "1"}] * 3
    assert sorted(values(store.search_errors.read(), "search_idx", "message")) == [
        (search_idx, "TimeoutError: no answer") for search_idx in (2, 4, 6)
    ]


def test_saved_searches_use_per_user_ledgers_and_are_idempotent(spark, tmp_path):
    tomorrow = NOON + timedelta(days=1)
    feed_df = table(
        spark,
        FEED_SCHEMA,
        [make_posting(1, "a"), make_posting(2, "b", listed_at=tomorrow)],
    )
    array_fields = "titles array<string>, locations array<string>, sites array<string>"
    specs = table(
        spark,
        f"spec_id long, {array_fields}, results_per_search int, hours_old int",
        [(spec_id, ["cook"], ["port"], ["indeed"], None, 168) for spec_id in (1, 2)],
    )
    for day, user_specs in [
        (NOON, specs.where("spec_id = 1")),
        (tomorrow, specs),
        (tomorrow, specs),
    ]:
        store = subscriptions.open_user_store(spark, str(tmp_path))
        subscriptions.run_saved_searches(store, feed_df, user_specs, [day])

    assert "description" in store.reports.read().columns
    assert sorted(values(store.reports.read(), "spec_id", "as_of", "job_url")) == [
        (1, NOON, "a"),
        (1, tomorrow, "b"),
        (2, tomorrow, "a"),
        (2, tomorrow, "b"),
    ]


def test_merge_is_idempotent_and_handles_out_of_order_runs(spark, tmp_path):
    batches_df = clean_runs(
        results(spark, {1: ["a", "b"], 2: ["a", "b", "c", None], 3: ["a"]})
    )
    for run_id in (1, 3, 2, 2, 1):
        CurrentPostings(spark, str(tmp_path)).merge(batches_df, [run_id])
    columns = ("job_url", "seq", "first_run_id", "last_run_id", "n_runs")
    assert sorted(values(CurrentPostings(spark, str(tmp_path)).read(), *columns)) == [
        ("a", 6, 1, 3, 3),
        ("b", 3, 1, 2, 2),
        ("c", 4, 2, 2, 1),
    ]


def test_single_report_is_sorted_newest_first_without_broadcasts(
    spark, store, spec, as_if_large
):
    days = [DAY - timedelta(days=n * 5 % 7) for n in range(20)]
    feed = [make_posting(n, f"u{n}", date_posted=day) for n, day in enumerate(days)]
    history = History(ledger=urls(spark, "old"))
    cycle.run_cycle(
        store, table(spark, FEED_SCHEMA, feed), spec, cycle.Run(1, NOON, 168), history
    )
    parts = sorted(Path(store.reports.folder(1)).glob("*.parquet"))
    actual = [
        day.as_py()
        for part in parts
        for day in pq.ParquetFile(part).read()["date_posted"]
    ]
    assert actual == sorted(days, reverse=True)


def test_ledger_compacts_automatically(spark, store, monkeypatch):
    monkeypatch.setattr(compacting_table, "MAX_LOOSE_PARTS", 2)
    for url in "abcd":
        store.ledger.absorb(urls(spark, "a", url))
    assert sorted(values(store.ledger.entries(), "job_url")) == list("abcd")
    assert len({Path(file).parent for file in store.ledger.entries().inputFiles()}) == 2


def test_retry_recovers_postings_from_failed_searches_idempotently(spark, store, spec):
    store.ledger.absorb(urls(spark, "delivered"))
    later = NOON + timedelta(seconds=1)
    feed = [
        make_posting(1, "delivered"),
        make_posting(2, "missed"),
        make_posting(3, "later", listed_at=later),
    ]
    feed = table(
        spark, FEED_SCHEMA, [*feed, make_posting(4, "other search", title="Baker")]
    )
    error_rows = [(1, "COOK", "port")] * 2 + [(9, "baker", "port")]
    errors_df = table(
        spark, "run_id long, search_title string, search_location string", error_rows
    )
    runs_df = table(spark, RUNS_SCHEMA, [(1, NOON, 24)])
    for _attempt in range(2):
        report = retry_searches(store, feed, spec.sites, errors_df, runs_df, run_id=2)
        recovered = values(report.rows, "failed_run_id", "search_title", "job_url")
        assert (report.n_total, recovered) == (2, [(1, "COOK", "missed")])
    assert bag(store.ledger.entries()) == Counter([("delivered", None), ("missed", 2)])


def test_reopened_store_filters_unseen_and_estimates_growth_from_summaries_only(
    spark, store
):
    summaries.summarise_ledger(store, urls(spark, "a", "b"))
    summaries.summarise_runs(store, results(spark, {1: ["a", "c", "c"]}))

    reopened_store = Store(spark, store.root)
    latest_df = results(spark, {2: ["b", "c", "d", None]})
    assert sorted(
        values(summaries.screen_unseen(reopened_store, latest_df), "job_url")
    ) == ["c", "d"]
    summaries.summarise_runs(reopened_store, latest_df)
    assert sorted(values(summaries.ledger_growth(reopened_store))) == [
        (1, 3, 2, 3),
        (2, 4, 3, 4),
    ]


def test_publish_keeps_latest_run_per_label_and_manual_ledger_entries(
    spark, store, tmp_path
):
    absorb_history(store)
    runs_df = table(
        spark, RUNS_SCHEMA, [(1, NOON, 24), (2, NOON + timedelta(seconds=30), 168)]
    )
    results_df = results(spark, {1: ['a,"1"'], 2: ['a,"1"']})
    cycle.emit_new(store, cycle.store_results(store, results_df, runs_df))
    publish_runs(store, str(tmp_path / "out"))
    ledger_path = tmp_path / "out/seen_jobs.csv"
    ledger_path.write_text("job_url\nby hand\n")
    publish_runs(store, str(tmp_path / "out"), [2])

    header = '"seq","job_url","date_posted","batch_label"\n'
    run_ts = "2025-04-02_12-00"
    assert {path.name: path.read_text() for path in tmp_path.glob("out/**/*.*")} == {
        f"jobs_24h_{run_ts}.csv": f'{header}0,"a,""1""","2025-04-02","jobs_24h_{run_ts}"\n',
        f"jobs_168h_{run_ts}.csv": f'{header}1,"a,""1""","2025-04-02","jobs_168h_{run_ts}"\n',
        f"jobs_new_{run_ts}.csv": header,
        "seen_jobs.csv": '"job_url"\n"a,""1"""\n"by hand"\n',
    }
    ledger_path.write_text('job_url\n"open')
    with pytest.raises(InvalidFileError):
        publish_runs(store, str(tmp_path / "out"))
