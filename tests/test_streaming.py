"""Tests for streaming queries across restarts, replays, late data and duplicate deliveries."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postsieve.columns import FEED_SCHEMA, FILES_SCHEMA
from postsieve.errors import InputError
from postsieve.operators.search import SearchSpec
from postsieve.session import configured
from postsieve.sources import compacting_table
from postsieve.sources.batch_table import BatchTable
from postsieve.streaming.cycles import stream_runs, stream_unseen, watch_folder
from postsieve.streaming.deliveries import (
    MicroBatch,
    Schedule,
    micro_batch_table,
    watch_table,
)
from postsieve.streaming.feed import DailySiteCounts, PostingStates, SearchAlerts
from postsieve.streaming.runs import PostingPickups, RunHealth
from tests.helpers import (
    DAY,
    NOON,
    MINIMAL_RESULTS_SCHEMA,
    bag,
    make_posting,
    write_file,
    stop,
    table,
    urls,
    values,
)

LONG_AGO = NOON - timedelta(days=400)


class StreamInput:
    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = watch_table(spark, self.folder, schema)

    def deliver(self, *rows) -> None:
        table(self.spark, self.schema, list(rows)).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamInput(spark, tmp_path / "feed", FEED_SCHEMA)


@pytest.fixture
def found(spark, tmp_path):
    return StreamInput(spark, tmp_path / "results", MINIMAL_RESULTS_SCHEMA)


def crash_and_restart(start_query, after_writing: str) -> None:
    """Fail a query right after it writes the named table, then restart to replay the micro-batch."""
    original_write_all = BatchTable.write_all

    def write_then_crash(self, *args, **kwargs):
        stored = original_write_all(self, *args, **kwargs)
        if self.path.endswith(after_writing):
            stop()
        return stored

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write_all", write_then_crash)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_watch_folder_reports_each_url_from_its_first_file(
    spark, tmp_path, store, schedule
):
    data_dir = tmp_path / "data"
    store.ledger.absorb(urls(spark))

    def start_query():
        return watch_folder(str(data_dir), store, schedule)

    write_file(data_dir, "raw/jobs_z.csv", 'job_url\na\nb\n""', modified=10**9)
    write_file(
        data_dir, "raw/jobs_y.csv", "title,job_url\n,b\n,c\n,c\nx", modified=10**9 + 1
    )
    start_query().awaitTermination()
    write_file(data_dir, "raw/jobs_very_old.csv", "job_url\na\nc\nd", modified=1)
    write_file(data_dir, "raw/jobs_bad.csv", "link\ne", modified=2)
    crash_and_restart(start_query, after_writing="file_reports")

    assert bag(store.file_reports.read(), "path", "job_url") == Counter(
        [("raw/jobs_z.csv", url) for url in ("a", "b", None)]
        + [("raw/jobs_y.csv", url) for url in ("c", "c", None)]
        + [("raw/jobs_very_old.csv", "d")]
    )
    assert sorted(values(store.ledger.entries(), "job_url")) == ["a", "b", "c", "d"]
    assert ("raw/jobs_bad.csv", "no_key") in values(
        store.file_log.read(), "path", "status"
    )


def test_watch_folder_reads_only_raw_files_breaks_ties_by_path_and_logs_empty_files(
    spark, tmp_path, store, schedule
):
    data_dir = tmp_path / "data"
    store.ledger.absorb(urls(spark))
    for name in "dbac":
        write_file(data_dir, f"raw/jobs_{name}.csv", "job_url\nu", modified=1)
    for ignored_path in ("seen_jobs.csv", "raw/notes.txt", "raw/jobs_x.csv/jobs_y.csv"):
        write_file(
            data_dir,
            ignored_path,
            "job_url\n" + "too large to open\n" * 100,
            modified=1,
        )
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        watch_folder(str(data_dir), store, schedule).awaitTermination()
        write_file(data_dir, "raw/jobs_zero.csv", "", modified=2)
        watch_folder(str(data_dir), store, schedule).awaitTermination()

    assert values(store.file_reports.read(), "path", "job_url") == [
        ("raw/jobs_a.csv", "u")
    ]
    assert bag(store.file_log.read(), "status") == {"ok": 4, "empty": 1}


def test_files_read_per_micro_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compacting_table, "MAX_LOOSE_PARTS", 2)
    key_table = micro_batch_table(
        spark, str(tmp_path / "keys"), "job_url string", ["job_url"]
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        batch = MicroBatch(urls(spark, "u0", f"u{batch_id}"), batch_id)
        assert values(batch.append_missing(key_table, batch.rows), "job_url") == [
            f"u{batch_id}"
        ]
        input_files = [
            file
            for section in key_table.sections(batch_id)
            for file in section.inputFiles()
        ]
        assert len({Path(file).parent for file in input_files}) <= 3


def test_redelivered_file_adds_no_rows(spark, tmp_path, store, schedule):
    store.ledger.absorb(urls(spark))
    source = StreamInput(spark, tmp_path / "files", FILES_SCHEMA)
    for _attempt in range(2):
        source.deliver(("raw/jobs_1.csv", NOON, 'job_url\na\n""'))
        stream_unseen(source.stream, store, schedule).awaitTermination()
    assert bag(store.file_reports.read(), "job_url") == {"a": 1, None: 1}

    with pytest.raises(InputError, match="would overwrite"):
        stream_unseen(
            source.stream, store, Schedule(str(tmp_path / "another checkpoint"))
        )


def test_runs_are_reported_exactly_once_after_crash_between_writes(
    spark, store, found, schedule
):
    store.ledger.absorb(urls(spark, "old"))
    found.deliver(
        (1, 1, "old", DAY), (2, 1, "a", DAY), (3, 1, "b", None), (4, 2, None, DAY)
    )
    crash_and_restart(
        lambda: stream_runs(found.stream, store, schedule), after_writing="/reports"
    )
    found.deliver((5, 3, "a", DAY), (6, 3, "b", DAY), (7, 3, None, DAY))
    stream_runs(found.stream, store, schedule).awaitTermination()
    assert sorted(values(store.reports.read(), "seq")) == [2, 4, 6, 7]


def test_updated_posting_alerts_only_for_newly_matched_searches(
    spark, tmp_path, feed, schedule
):
    alerts = SearchAlerts(spark, str(tmp_path))
    spec = SearchSpec.from_lists(spark, ["cook", "Chef"], ["port", "port"])

    def start_query():
        return alerts.follow(feed.stream, spec, urls(spark, "seen"), schedule)

    feed.deliver(
        make_posting(1, "a"),
        make_posting(2, "seen"),
        make_posting(3, "b", date_posted=None),
    )
    start_query().awaitTermination()
    feed.deliver(
        make_posting(1, "a"),
        make_posting(4, "a", title="Chef Cook"),
        make_posting(5, None),
    )
    crash_and_restart(start_query, after_writing="alerts")
    assert sorted(values(alerts.read())) == [
        ("a", "Chef", "port"),
        ("a", "cook", "port"),
    ]


def test_late_row_updates_only_first_listed_at(spark, tmp_path, feed, schedule):
    states = PostingStates(spark, str(tmp_path))
    later = NOON + timedelta(hours=1)
    feed.deliver(make_posting(1, "a"), make_posting(2, "b"), make_posting(3, "c"))
    states.follow(feed.stream, schedule).awaitTermination()
    feed.deliver(
        make_posting(4, "a", title="Old", listed_at=LONG_AGO),
        make_posting(5, "b", title=None, listed_at=later),
    )
    crash_and_restart(
        lambda: states.follow(feed.stream, schedule), after_writing="changes"
    )
    columns = ("job_url", "first_listed_at", "last_listed_at", "title")
    assert sorted(values(states.read(), *columns)) == [
        ("a", LONG_AGO, NOON, "Cook"),
        ("b", NOON, later, None),
        ("c", NOON, NOON, "Cook"),
    ]


def test_query_with_trigger_interval_keeps_processing_new_data(spark, tmp_path, feed):
    states = PostingStates(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    query = states.follow(
        feed.stream, Schedule(str(tmp_path / "checkpoint"), "1 second", 2)
    )
    try:
        for posting_id, url in enumerate("ab"):
            feed.deliver(make_posting(posting_id, url))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(states.read(), "job_url")) == ["a", "b"]
    assert spark.conf.getAll == original_conf


def test_postings_are_counted_once_by_event_date_even_when_late(
    spark, tmp_path, feed, schedule
):
    counts = DailySiteCounts(spark, str(tmp_path))

    def start_query():
        return counts.follow(feed.stream, urls(spark, "seen", "seen"), schedule)

    feed.deliver(make_posting(1, "a"), make_posting(1, "a"), make_posting(2, "seen"))
    start_query().awaitTermination()
    feed.deliver(
        make_posting(1, "a"),
        make_posting(3, None, date_posted=None),
        make_posting(4, "a", listed_at=LONG_AGO, site=None),
    )
    crash_and_restart(start_query, after_writing="snapshots")
    assert sorted(values(counts.read())) == [
        (LONG_AGO.date(), None, 1, 0, 1),
        (DAY, "indeed", 3, 1, 2),
    ]


def test_run_status_reflects_result_and_error_streams(spark, tmp_path, found, schedule):
    health = RunHealth(spark, str(tmp_path))
    schema = "run_id long, search_title string, search_location string"
    errors = StreamInput(spark, tmp_path / "errors", schema)

    def start_query():
        return health.follow(found.stream, errors.stream, schedule)

    errors.deliver((1, "cook", "Port"), (2, "cook", "Port"))
    found.deliver((1, 3, "a", None), (2, 4, "a", None))
    start_query().awaitTermination()
    errors.deliver((1, "cook", "Port"))
    found.deliver((3, 1, "a", DAY), (4, 4, "a", DAY))
    crash_and_restart(start_query, after_writing="snapshots")
    assert sorted(values(health.read())) == [
        (1, 1, 0, 1, "some_failed"),
        (2, 0, 0, 1, "no_results"),
        (3, 1, 1, 0, "all_undated"),
        (4, 2, 1, 0, "ok"),
    ]


def test_pickups_are_joined_once_in_either_arrival_order(
    spark, tmp_path, feed, found, schedule
):
    pickups = PostingPickups(spark, str(tmp_path))
    week = timedelta(hours=168)
    second = timedelta(seconds=1)
    run_starts = [(1, NOON + 119 * second), (2, NOON + week), (3, NOON + week + second)]
    runs = table(spark, "run_id long, started_at timestamp_ntz", run_starts)

    def start_query():
        return pickups.follow(feed.stream, found.stream, runs, schedule)

    feed.deliver(make_posting(1, "a"))
    found.deliver((1, 1, "a", None), (2, 1, "b", DAY))
    start_query().awaitTermination()
    feed.deliver(make_posting(1, "a"), make_posting(2, "b"))
    found.deliver((3, 1, "a", DAY), (4, 2, "a", DAY), (5, 3, "a", DAY))
    crash_and_restart(start_query, after_writing="/pickups")
    assert sorted(values(pickups.read())) == [
        (1, 1, "a", 1),
        (1, 2, "a", 168 * 60),
        (2, 1, "b", 1),
    ]
