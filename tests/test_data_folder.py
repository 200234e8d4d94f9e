"""Tests for incremental sync and in-place processing of an on-disk data folder.

All malformed files are synthetic.
"""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from postsieve import filesystem
from postsieve.columns import FEED_SCHEMA
from postsieve.errors import MissingInputError, MissingLedgerError, InvalidFileError
from postsieve.operators.search import SearchSpec
from postsieve.plans import cycle, in_place
from postsieve.plans.rebuild import History, rebuild_ledger, sync_raw_files
from postsieve.sources import csv_folder
from postsieve.sources.csv_folder import RAW_FILES, DataFolder
from postsieve.sources.ledger import Ledger
from postsieve.sources.manifest import Manifest
from postsieve.sources.store import Store
from tests.helpers import (
    NOON,
    Stopped,
    bag,
    bytes_read,
    write_file,
    stop,
    table,
    values,
)

FUTURE = int(datetime(2100, 1, 1).timestamp())


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "my data [1]"


@pytest.fixture
def folder(spark, data) -> DataFolder:
    return DataFolder(spark, str(data))


def read_folder_contents(root: Path | str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(root).rglob("*") if path.is_file()}


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="") as stream:
        return list(csv.reader(stream))


def sync_and_collect(store: Store, folder: DataFolder) -> dict[str, tuple]:
    file_stats_df = sync_raw_files(Store(store.spark, store.root), folder).per_file()
    rows = values(file_stats_df, "path", "change", "n_urls", "n_added")
    return {
        Path(path).stem.removeprefix("jobs_"): tuple(stats) for path, *stats in rows
    }


@pytest.mark.parametrize(
    "max_named, is_mounted", [(csv_folder.MAX_NAMED_FILES, True), (1, True), (1, False)]
)
def test_sync_detects_each_change_type(
    data, folder, store, monkeypatch, max_named, is_mounted
):
    monkeypatch.setattr(csv_folder, "MAX_NAMED_FILES", max_named)
    if not is_mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    for name, text in dict(
        same="a", gone="b\nc", longer="d", later="e", bad='"f'
    ).items():
        write_file(data, f"raw/jobs_{name}.csv", f"job_url\n{text}", modified=1)
    write_file(data, "raw/jobs_zero.csv", "", modified=1)
    assert {change for change, *_ in sync_and_collect(store, folder).values()} == {
        "new"
    }

    (data / "raw/jobs_gone.csv").unlink()
    write_file(data, "raw/jobs_longer.csv", "job_url\nd\nx\ny", modified=1)
    write_file(data, "raw/jobs_later.csv", "job_url\nx", modified=2)
    write_file(data, "raw/jobs_fresh.csv", "", modified=2)
    assert sync_and_collect(store, folder) == {
        "same": ("unchanged", 1, 0),
        "bad": ("unchanged", None, 0),
        "zero": ("unchanged", None, 0),
        "gone": ("removed", 2, 0),
        "later": ("changed", 1, 1),
        "longer": ("changed", 3, 1),
        "fresh": ("new", None, 0),
    }
    assert sorted(values(store.ledger.entries(), "job_url")) == list("abcdexy")

    snapshot = read_folder_contents(store.root)
    assert [change for change, *_ in sync_and_collect(store, folder).values()] == [
        "unchanged"
    ] * 6
    assert read_folder_contents(store.root) == snapshot
    totals_df = rebuild_ledger(store, History(folder)).breakdown.filter(
        "kind != 'file'"
    )
    assert dict(values(totals_df, "source", "n_urls")) == {
        "raw": 4,
        "ledger": 7,
        "total": 7,
    }


def test_incremental_cycle_reads_only_new_file_and_matches_full_sync(
    spark, data, folder, store, tmp_path
):
    for n in range(8):
        write_file(
            data,
            f"raw/jobs_{n}.csv",
            f"job_url,description\nu{n},{'x' * 10**6}",
            modified=1,
        )
    feed_df = table(spark, FEED_SCHEMA, [])
    spec = SearchSpec.from_lists(spark, ["cook"], ["Port"])
    bytes_per_run = []
    for run_id in (1, 2):
        write_file(
            data, f"raw/jobs_day_{run_id}.csv", f"job_url\nday {run_id}", modified=1
        )
        with bytes_read(spark) as get_bytes_read:
            cycle.run_cycle(
                store, feed_df, spec, cycle.Run(run_id, NOON, 24), History(folder)
            )
        bytes_per_run.append(get_bytes_read())
    assert bytes_per_run[0] > 8 * 10**6 and bytes_per_run[1] < 10**6 / 2

    fresh_store = Store(spark, str(tmp_path / "other"))
    sync_raw_files(fresh_store, folder)
    assert sorted(values(store.ledger.entries())) == sorted(
        values(fresh_store.ledger.entries())
    )


@pytest.mark.parametrize("owner, step", [(Ledger, "absorb"), (Manifest, "commit")])
def test_interrupted_sync_loses_no_urls_on_retry(data, folder, store, owner, step):
    write_file(data, "raw/jobs_1.csv", "job_url\na", modified=1)
    sync_raw_files(store, folder)
    write_file(data, "raw/jobs_2.csv", "job_url\nb", modified=1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        sync_raw_files(store, folder)
    assert sync_and_collect(store, folder)["2"][:2] == ("new", 1)
    assert sorted(values(store.ledger.entries(), "job_url")) == ["a", "b"]


def test_large_folder_avoids_driver_side_listing(data, folder, monkeypatch):
    write_file(data, "raw/jobs_full.csv", "job_url\na", modified=FUTURE)
    for n in range(100_000):
        (data / f"raw/jobs_{n}.csv").touch()
    monkeypatch.setattr(filesystem, "list_files", stop)
    monkeypatch.setattr(csv_folder, "read_folder", stop)
    assert dict(values(folder.listing(RAW_FILES).groupBy("size").count())) == {
        0: 100_000,
        9: 1,
    }
    assert values(folder.latest(RAW_FILES), "content") == ["job_url\na"]


def test_large_sync_reads_only_changed_files_without_driver_side_listing(
    data, folder, store, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_NAMED_FILES", 1)
    monkeypatch.setattr(csv_folder, "read_folder", stop)
    monkeypatch.setattr(csv_folder, "_with_content", stop)
    original_fetch_files = csv_folder.fetch_files
    fetched_names = []

    def spy_fetch_files(listing_df, *args):
        fetched_names.append(
            sorted(Path(path).stem[-1] for path in values(listing_df, "path"))
        )
        return original_fetch_files(listing_df, *args)

    monkeypatch.setattr(csv_folder, "fetch_files", spy_fetch_files)
    for mtime, names in enumerate(["abc", "cd"], start=1):
        for name in names:
            write_file(data, f"raw/jobs_{name}.csv", f"job_url\n{name}{mtime}", mtime)
        sync_raw_files(store, folder)
    assert fetched_names == [list("abc"), list("cd")]
    assert sorted(values(store.ledger.entries(), "job_url")) == [
        "a1",
        "b1",
        "c1",
        "c2",
        "d2",
    ]


def test_executor_side_reads_match_file_scan(data, folder, monkeypatch):
    contents = {
        "zero": "",
        "é +%20": "\ufeffjob_url\r\né",
        "long": "job_url\n" + "u\n" * 50,
    }
    for name, text in contents.items():
        write_file(data, f"raw/jobs_{name}.csv", text, modified=1)
    (data / "raw/jobs_bytes.csv").write_bytes(b"job_url\n\xff")
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 50)
    scanned_df = folder.read(RAW_FILES)
    monkeypatch.setattr(csv_folder, "MAX_NAMED_FILES", 1)
    assert bag(folder.read(RAW_FILES), *scanned_df.columns) == bag(scanned_df)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_filter_view_and_rebuild_work_in_place(data, folder, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    header = ["Title", "job_url", "run_id", "location", "company", "title"]
    text = ",".join(header) + '\nx,old\nx,a,7,Port,"Acme, ""Ltd""",Cook\n,a\n,\n'
    write_file(data, "raw/jobs_1.csv", text, modified=2)
    write_file(data, "raw/jobs_2.csv", "job_url\nunfiltered", modified=1)
    write_file(
        data, "output/jobs_new_z.csv", "job_url\nfrom a fast clock", modified=FUTURE
    )
    write_file(
        data, "seen_jobs.csv", 'note,job_url\n,old\n,old\n,""\n,other', modified=1
    )

    report = in_place.filter_folder(folder, NOON)
    assert str(report) == "4 rows: 1 seen, 3 new; the ledger went from 2 to 3"
    output_header, *rows = read_csv_records(
        data / "output/jobs_new_2025-04-02_12-00.csv"
    )
    assert (
        output_header == header
        and ["x", "a", "7", "Port", 'Acme, "Ltd"', "Cook"] in rows
    )
    assert sorted(values(in_place.view_folder(folder), "job_url"), key=str) == [
        None,
        "a",
        "a",
    ]
    assert read_csv_records(data / "seen_jobs.csv") == [
        ["job_url"],
        ["a"],
        ["old"],
        ["other"],
    ]

    assert in_place.filter_folder(folder, NOON).n_new == 1
    assert len(read_csv_records(data / "output/jobs_new_2025-04-02_12-00.csv")) == 4
    assert values(in_place.view_folder(folder), "job_url") == [None]
    totals = dict(values(in_place.rebuild_folder(folder).breakdown, "source", "n_urls"))
    assert (totals["raw"], totals["ledger"], totals["total"]) == (3, 3, 4)
    assert read_csv_records(data / "seen_jobs.csv")[1:] == [
        ["a"],
        ["old"],
        ["other"],
        ["unfiltered"],
    ]


def test_rebuild_restores_deleted_ledger_without_rereading_raw_files(data, folder):
    write_file(data, "raw/jobs_1.csv", "job_url\na", modified=1)
    in_place.rebuild_folder(folder)
    (data / "seen_jobs.csv").unlink()
    # Change the content but not the size or mtime, so any reread would add "b" to the ledger.
    write_file(data, "raw/jobs_1.csv", "job_url\nb", modified=1)
    in_place.rebuild_folder(folder)
    assert read_csv_records(data / "seen_jobs.csv") == [["job_url"], ["a"]]


@pytest.mark.parametrize(
    "ledger, raw, error",
    [
        (None, "job_url\na", MissingLedgerError),
        ('job_url\n"cut', "job_url\na", InvalidFileError),
        ("job_url", None, MissingInputError),
        ("job_url", "", InvalidFileError),
    ],
)
def test_filter_writes_nothing_on_missing_or_invalid_input(
    data, folder, ledger, raw, error
):
    for path, text in (("seen_jobs.csv", ledger), ("raw/jobs_1.csv", raw)):
        if text is not None:
            write_file(data, path, text, modified=1)
    snapshot = read_folder_contents(data), set(data.iterdir())
    with pytest.raises(error):
        in_place.filter_folder(folder, NOON)
    assert (read_folder_contents(data), set(data.iterdir())) == snapshot


def test_report_preserves_record_with_single_null_field(data, folder):
    write_file(data, "seen_jobs.csv", "job_url", modified=1)
    write_file(data, "raw/jobs_1.csv", 'job_url\n""', modified=1)
    in_place.filter_folder(folder, NOON, ["raw/jobs_1.csv"])
    assert values(in_place.view_folder(folder, required=())) == [(None,) * 4]
