"""Test that large CSV files are split into records without repeatedly copying their text."""

import csv
from hashlib import sha256

from postsieve import scratch
from postsieve.sources import csv_folder
from postsieve.sources.csv_records import split_records, parse_fields
from tests.helpers import bag, files


def test_large_file_text_is_stored_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    file = tmp_path / "jobs.csv"
    rows = [(n, f"u{n}", f"a\n\n{sha256(bytes(n)).hexdigest()}") for n in range(5000)]
    with file.open("w", newline="") as stream:
        csv.writer(stream).writerows(
            [("job_url", "description"), *(row[1:] for row in rows)]
        )
    records_df = parse_fields(split_records(csv_folder.read_folder(spark, str(file))))
    assert bag(records_df, "record_no", "job_url", "description") == dict.fromkeys(
        rows, 1
    )
    stored_bytes = sum(part.stat().st_size for part in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < file.stat().st_size


def test_keep_empty_files_emits_row_for_header_only_file(spark):
    split_df = split_records(
        files(spark, {"a.csv": "job_url\nu", "b.csv": "job_url\n"})
    )
    actual = bag(
        parse_fields(split_df, keep_empty_files=True), "path", "record_no", "job_url"
    )
    assert actual == {("a.csv", 0, "u"): 1, ("b.csv", None, None): 1}
