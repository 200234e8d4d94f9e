"""Test that unchanged ledger files and URL counts are not reprocessed. Corruption is synthetic."""

from pathlib import Path

import pytest

from postsieve.errors import InvalidFileError
from postsieve.plans import in_place
from postsieve.plans.rebuild import History, absorb_history
from postsieve.sources import ledger_file
from postsieve.sources.csv_folder import LEDGER_FILE, Archive, DataFolder
from postsieve.sources.ledger import Ledger
from postsieve.sources.ledger_file import LedgerFile
from postsieve.sources.manifest import Manifest
from tests.helpers import NOON, Stopped, bytes_read, files, write_file, stop, values


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "data"


def test_ledger_file_io_is_skipped_when_unchanged(spark, data, store):
    folder = DataFolder(spark, str(data))
    ledger_path = data / LEDGER_FILE
    write_file(data, LEDGER_FILE, "job_url\nold", modified=1)
    write_file(data, "raw/jobs_1.csv", "job_url\nold\nnew", modified=1)
    absorb_history(store, History(ledger=LedgerFile(spark, str(data))))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ledger_file, "scan_ledger", stop)
        assert in_place.filter_folder(folder, NOON, store=store).n_new == 1
        patch.setattr(ledger_file, "write_ledger_file", stop)
        in_place.rebuild_folder(folder, store)
    assert ledger_path.read_text().split() == ['"job_url"', '"new"', '"old"']

    write_file(
        data, LEDGER_FILE, ledger_path.read_text().replace("old", "odd"), modified=2
    )
    absorb_history(store, History(ledger=LedgerFile(spark, str(data))))
    LedgerFile(spark, str(data)).write_from(store.ledger)
    assert ledger_path.read_text().split() == ['"job_url"', '"new"', '"odd"', '"old"']


def test_ledger_file_is_reread_after_interrupted_import(spark, data, store):
    write_file(data, LEDGER_FILE, "job_url\na", modified=1)
    history = History(ledger=LedgerFile(spark, str(data)))
    absorb_history(store)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Ledger, "absorb", stop)
        absorb_history(store, history)
    absorb_history(store, history)
    assert values(store.ledger.entries(), "job_url") == ["a"]


def test_corrupt_file_skipped_by_non_strict_import_is_never_overwritten(
    spark, data, store
):
    write_file(data, LEDGER_FILE, 'job_url\na\n"cut', modified=1)
    absorb_history(store, History(ledger=LedgerFile(spark, str(data), strict=False)))
    with pytest.raises(InvalidFileError):
        in_place.rebuild_folder(DataFolder(spark, str(data)), store)
    assert (data / LEDGER_FILE).read_text() == 'job_url\na\n"cut'


def test_raw_url_count_is_incremental_when_files_are_only_added(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))

    def commit_and_count_urls(*urls_by_file: str) -> int:
        texts = ("\n".join(["job_url", *urls]) for urls in urls_by_file)
        folder = files(
            spark, {f"raw/jobs_{n}.csv": text for n, text in enumerate(texts)}
        )
        manifest.commit(manifest.scan(Archive(folder)))
        return manifest.count_urls()

    assert manifest.count_urls() == 0
    assert commit_and_count_urls("ab", "bcx", "y") == 5
    assert commit_and_count_urls("ab", "bc") == 3
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Manifest, "urls", stop)
        assert commit_and_count_urls("ab", "bc", "axy", "yz") == 6
    with bytes_read(spark) as get_bytes_read:
        assert manifest.count_urls() == 6
    assert get_bytes_read() == 0
