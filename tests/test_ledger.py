"""Test ledger compaction, lookups and write safety using byte and file counts."""

import math
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.columns import FEED_SCHEMA
from postsieve.errors import ConcurrentWriteError
from postsieve.plans import cycle, feed_ledger
from postsieve.sources import compacting_table, lease, segments
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.compacting_table import count_retained_segments
from postsieve.sources.lease import Lease
from postsieve.sources.ledger import Ledger
from postsieve.sources.store import Store
from tests.helpers import (
    DAY,
    NOON,
    Stopped,
    bag,
    bytes_read,
    make_posting,
    results,
    stop,
    table,
    urls,
    values,
)


def make_numbered_urls(spark, *range_args: int) -> DataFrame:
    url = F.concat(
        F.lit("https://board.invalid/jobs/"), F.sha2(F.col("id").cast("string"), 256)
    )
    return spark.range(*range_args).select(
        url.alias("job_url"), F.lit(1).cast("long").alias("run_id")
    )


def stored_file_sizes(ledger: Ledger) -> dict[Path, int]:
    return {file: file.stat().st_size for file in Path(ledger.path).rglob("*.parquet")}


def count_stored_rows(ledger: Ledger) -> int:
    return sum(pq.read_metadata(file).num_rows for file in stored_file_sizes(ledger))


@pytest.mark.parametrize("growth", [0, 1, -1])
def test_compaction_bounds_segment_count_and_write_amplification(growth):
    segment_sizes, n_appended, n_written = [], 0, 0
    for step in range(20_000):
        n_uncompacted = 20_001 + growth * step
        n_retained = count_retained_segments(segment_sizes, n_uncompacted)
        segment_sizes[n_retained:] = [sum(segment_sizes[n_retained:]) + n_uncompacted]
        n_appended = n_appended + n_uncompacted
        n_written = n_written + segment_sizes[-1]
        assert len(segment_sizes) <= 2 * math.log2(n_appended / n_uncompacted + 1) + 1
    assert n_written <= n_appended * math.log2(20_000)


def test_small_appends_never_rewrite_base_segment_and_add_little_storage(spark, store):
    ledger = store.ledger
    ledger.absorb(make_numbered_urls(spark, 50_000))
    ledger.compact()
    base_files = stored_file_sizes(ledger)
    peak_bytes = 0
    for run_id in range(1, 201):
        ledger.record(results(spark, {run_id: [f"u{run_id}"]}), [run_id])
        peak_bytes = max(peak_bytes, sum(stored_file_sizes(ledger).values()))
        assert (
            base_files.items() <= stored_file_sizes(ledger).items()
            and len(stored_file_sizes(ledger)) < 20
        )

    assert peak_bytes < 1.1 * sum(base_files.values())
    assert (
        ledger.compact() == []
        and base_files.items() <= stored_file_sizes(ledger).items()
    )
    assert (
        count_stored_rows(ledger)
        == ledger.size()
        == ledger.entries().distinct().count()
        == 50_200
    )


@pytest.mark.parametrize("step", ["create_mark", "remove_if_made_here"])
def test_interrupted_compaction_does_not_lose_or_duplicate_keys(spark, store, step):
    for url in "abc":
        store.ledger.absorb(urls(spark, url))
    with store.lease.held(), pytest.MonkeyPatch.context() as patch, pytest.raises(
        Stopped
    ):
        patch.setattr(filesystem, step, stop)
        store.ledger.compact()
    assert sorted(values(store.ledger.entries(), "job_url")) == list("abc")

    store.ledger.absorb(urls(spark, "a", "d"))
    assert store.ledger.compact() == [] and count_stored_rows(store.ledger) == 4
    assert sorted(values(store.ledger.entries(), "job_url")) == list("abcd")


def test_missing_part_file_aborts_compaction_before_any_deletion(spark, store):
    for url in "ab":
        store.ledger.absorb(urls(spark, url))
    missing_file, intact_file = sorted(stored_file_sizes(store.ledger))
    missing_file.unlink()
    with pytest.raises(OSError, match="damaged"):
        store.ledger.compact()
    assert intact_file.exists() and not store.ledger.layout().segments


def test_compaction_reports_but_never_deletes_files_from_another_process(
    spark, store, tmp_path
):
    for url in "ab":
        store.ledger.absorb(urls(spark, url))
    copied_ledger = Ledger(
        spark, str(shutil.copytree(store.ledger.path, tmp_path / "inherited"))
    )
    files_before = stored_file_sizes(copied_ledger)
    superseded = copied_ledger.compact()
    assert files_before.items() < stored_file_sizes(copied_ledger).items()
    assert set(map(Path, superseded)) == {file.parent for file in files_before}

    for folder in superseded:
        shutil.rmtree(folder)
    assert copied_ledger.absorb(urls(spark, "b", "c")).sizes == {3: 1}
    assert sorted(values(copied_ledger.entries(), "job_url")) == list("abc")


def test_small_batch_lookup_scans_fraction_of_large_ledger(spark, store):
    store.ledger.absorb(make_numbered_urls(spark, 12_000_000))
    assert store.ledger.compact() == []
    batch_df = make_numbered_urls(spark, 0, 16_000_000, 40_000)
    with bytes_read(spark) as get_bytes_read:
        unseen_urls = values(store.ledger.unseen(batch_df), "job_url")
    assert sorted(unseen_urls) == sorted(values(batch_df, "job_url")[300:])
    assert 0 < get_bytes_read() < 0.1 * sum(stored_file_sizes(store.ledger).values())


@pytest.mark.parametrize("max_rows, n_buckets", [(0, 11), (4096, 11), (4096, 1)])
def test_composite_keys_are_found_by_slot_lookup_or_join(
    spark, tmp_path, monkeypatch, max_rows, n_buckets
):
    monkeypatch.setattr(compacting_table, "MAX_LOOSE_ROWS", 100)
    monkeypatch.setattr(segments, "MAX_LOOKUP_ROWS", max_rows)
    keys_df = spark.range(3000).selectExpr(
        "int(id % 7) AS spec_id", "string(id) AS job_url", "id"
    )
    ledger = Ledger(spark, str(tmp_path), "spec_id long, job_url string")
    ledger.absorb(keys_df.filter("id % 3 > 0"))
    ledger.compact(n_buckets)
    unseen_df = ledger.unseen(keys_df.withColumn("run_id", F.lit(1)))
    assert sorted(values(unseen_df, "id")) == list(range(0, 3000, 3))


def test_redelivered_feed_days_append_only_new_urls(spark, store):
    rows = [
        make_posting(1, "old"),
        make_posting(2, "a"),
        make_posting(2, "a"),
        make_posting(3, None),
    ]
    rows += [
        make_posting(n, url, listed_at=NOON + timedelta(days=2))
        for n, url in ((4, "a"), (5, "b"))
    ]
    store.ledger.absorb(urls(spark, "old"))
    for delivered_rows in (rows, [*rows, make_posting(6, "late")]):
        feed_ledger.remember_feed(store, table(spark, FEED_SCHEMA, delivered_rows))
        store.ledger.compact()
    expected = [
        ("a", DAY),
        ("b", DAY + timedelta(days=2)),
        ("late", DAY),
        ("old", None),
    ]
    assert sorted(values(feed_ledger.read_first_seen_days(store))) == expected
    assert count_stored_rows(store.ledger) == 4


def test_concurrent_writer_is_rejected_without_losing_keys(spark, store):
    store.ledger.absorb(urls(spark))
    original_write = BatchTable.write
    other_store = Store(spark, store.root)

    def write_with_contention(*args, **kwargs):
        with pytest.raises(ConcurrentWriteError):
            cycle.backfill(other_store, results(spark, {2: ["b"]}))
        return original_write(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_with_contention)
        cycle.backfill(store, results(spark, {1: ["a"]}))
    assert other_store.batches.ids() == [1]
    cycle.backfill(other_store, results(spark, {2: ["b"]}))
    assert bag(store.ledger.entries()) == {("a", 1): 1, ("b", 2): 1}


def test_at_most_one_concurrent_writer_acquires_lease(spark, tmp_path):
    barrier = Barrier(6)

    def try_acquire(_) -> bool:
        barrier.wait()
        try:
            with Lease(spark, str(tmp_path)).held():
                barrier.wait()
                return True
        except ConcurrentWriteError:
            barrier.wait()
            return False

    with ThreadPoolExecutor(6) as pool:
        holder_counts = [sum(pool.map(try_acquire, range(6))) for _ in range(10)]
    assert max(holder_counts) == 1 and not any(tmp_path.iterdir())


def test_lease_is_renewed_while_held_and_expires_after_writer_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lease, "EXPIRY_SECONDS", 3.0)
    (tmp_path / "_writer_1").touch()
    with pytest.raises(ConcurrentWriteError), Lease(spark, str(tmp_path)).held():
        pass
    with Lease(spark, str(tmp_path / "other")).held():
        time.sleep(3.5)
        with pytest.raises(ConcurrentWriteError), Lease(
            spark, str(tmp_path / "other")
        ).held():
            pass

    next_lease = Lease(spark, str(tmp_path))
    with next_lease.held():
        monkeypatch.setattr(lease, "EXPIRY_SECONDS", 0.0)
        with pytest.raises(ConcurrentWriteError, match="lapsed"), next_lease.held():
            pass


@pytest.mark.parametrize("is_repeat", [False, True])
def test_partially_written_report_is_ignored_and_run_resumes(spark, store, is_repeat):
    store.ledger.absorb(urls(spark, "old"))
    store.write_raw_batch(results(spark, {1: ["old", "a", "b"]}), [1])
    if is_repeat:
        cycle.emit_new(store)
    original_write = BatchTable._write

    def fail_after_partial_write(*args):
        original_write(*args)
        next(Path(store.reports.folder(1)).glob("*.parquet")).unlink()
        stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(BatchTable, "_write", fail_after_partial_write)
        cycle.emit_new(store)
    assert Path(store.reports.folder(1)).exists() and store.reports.ids() == []
    assert cycle.unfinished_runs(store) == [1]
    assert sorted(values(cycle.resume(store).rows, "job_url")) == ["a", "b"]
    assert store.reports.sizes() == {1: 2} and store.ledger.size() == 3
