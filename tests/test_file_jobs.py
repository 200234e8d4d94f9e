"""Test the jobs that process a folder of CSV files. The malformed files are synthetic."""

from collections import Counter
from datetime import date

import pytest

from postsieve.errors import MissingInputError, MissingLedgerError, InvalidFileError
from postsieve.plans import files as jobs
from postsieve.plans.rebuild import History, rebuild_ledger
from postsieve.sources.csv_records import latest_batch
from tests.helpers import Stopped, bag, files, stop, urls, values


@pytest.fixture
def folder(spark):
    return files(
        spark,
        {
            "raw/jobs_9.csv": "job_url,date_posted\na,2025-01-31\nb,soon",
            "raw/jobs_5.csv": 'job_url\nlost\n"cut off',
            "raw/jobs_4.csv": "job_url\n",
            "raw/jobs_1.csv": "my note,job_url\n1,b\n2,c\n3,c\n4,\n5,old",
            "output/jobs_new_2.csv": "title,company,job_url,location\nCook,Acme,a,Port",
            "output/jobs_new_1.csv": "job_url\na",
        },
    )


def test_rebuild_merges_valid_files_and_reports_each_source(spark, store, folder):
    first_result = rebuild_ledger(
        store, History(folder, urls(spark, "old", "file is gone", None))
    )
    rebuild_ledger(store, History(folder))

    ledger_urls = sorted(values(store.ledger.entries(), "job_url"))
    assert ledger_urls == ["a", "b", "c", "file is gone", "old"]
    assert values(first_result.rejects) == [("raw/jobs_5.csv", "malformed")]
    assert set(values(first_result.breakdown, "source", "n_urls", "n_files")) == {
        ("raw/jobs_9.csv", 2, 1),
        ("raw/jobs_4.csv", 0, 1),
        ("raw/jobs_1.csv", 3, 1),
        ("raw", 4, 4),
        ("ledger", 2, None),
        ("total", 5, None),
    }


def test_rebuild_without_history_creates_empty_ledger(store):
    assert bag(rebuild_ledger(store).breakdown, "n_urls") == {0: 3}
    assert store.ledger.exists()


def test_filter_batch_keeps_duplicates_and_columns_and_updates_ledger(
    spark, store, folder
):
    batch = latest_batch(folder)
    with pytest.raises(MissingLedgerError):
        jobs.filter_batch(store, batch)
    store.ledger.absorb(urls(spark, "old"))

    first_report = jobs.filter_batch(store, batch)
    assert (first_report.n_total, first_report.n_seen, first_report.n_new) == (5, 1, 4)
    assert sorted(values(first_report.rows, "my note")) == ["1", "2", "3", "4"]
    assert values(jobs.filter_batch(store, batch).rows, "my note", "run_id") == [
        ("4", 2)
    ]
    assert jobs.filter_batch(store, batch, run_id=1).n_new == 4
    assert sorted(values(store.ledger.entries(), "job_url")) == ["b", "c", "old"]


def test_filter_retry_overwrites_report_after_failure_before_ledger_write(
    spark, store, folder
):
    store.ledger.absorb(urls(spark, "old"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.ledger, "record", stop)
        jobs.filter_batch(store, latest_batch(folder))
    jobs.filter_batch(store, latest_batch(folder))
    assert store.file_reports.read().count() == 4


def test_filter_files_processes_oldest_first_and_logs_skipped_files(
    spark, store, folder
):
    store.ledger.absorb(urls(spark, "old", "c"))
    paths = ["raw/jobs_1.csv", "raw/jobs_9.csv", "raw/jobs_5.csv", "raw/typo.csv"]
    report = jobs.filter_files(store, folder, paths)

    assert bag(report.rows, "path", "job_url") == Counter(
        [("raw/jobs_9.csv", "a"), ("raw/jobs_9.csv", "b"), ("raw/jobs_1.csv", None)]
    )
    statuses = dict(values(store.file_log.read(), "path", "status"))
    assert [statuses[path] for path in paths] == ["ok", "ok", "malformed", "missing"]


def test_view_output_reads_named_file_and_rejects_missing_or_invalid_files(folder):
    assert values(jobs.view_output(folder, "jobs_new_2.csv")) == [
        ("Port", "a", "Acme", "Cook")
    ]
    with pytest.raises(MissingInputError):
        jobs.view_output(folder, "jobs_new_3.csv")
    with pytest.raises(InvalidFileError, match="company, location, title"):
        jobs.view_output(folder)


def test_imported_history_is_typed_and_skipped_files_are_listed(
    spark, folder, tmp_path
):
    history_df = jobs.import_history(folder, str(tmp_path))
    jobs.audit_folder(folder, str(tmp_path))

    assert bag(history_df, "date_posted") == {date(2025, 1, 31): 1, None: 6}
    assert {"my note": "5"} in values(history_df, "extra_columns")
    for table_name in ("skipped", "rejected"):
        listing_df = spark.read.parquet(str(tmp_path / table_name))
        assert values(listing_df) == [("raw/jobs_5.csv", "malformed")]
