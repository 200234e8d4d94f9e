"""Tests for the CSV dialect and folder reader. All malformed files are synthetic."""

import csv
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.errors import MissingInputError, MissingLedgerError, InvalidFileError
from postsieve.reports.files import audit_files, header_drift
from postsieve.session import configured
from postsieve.sources import csv_folder, csv_lines, csv_records
from postsieve.sources.csv_folder import RAW_FILES, latest_path, read_folder
from postsieve.sources.ledger_export import scan_ledger, write_ledger
from postsieve.sources.named_csv import write_named_files
from tests.helpers import bag, files, write_file, stop, urls, values

BOM = "\N{BYTE ORDER MARK}"


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character. Return None on an unclosed quote."""
    text = text.removeprefix(BOM) + "\r\n"
    records = []
    fields = []
    value = ""
    pos = 0
    field_start = line_start = 0
    while pos < len(text):
        if pos == field_start and text[pos] == '"':
            while text.startswith('"', pos):
                quote_end = text.find('"', pos + 1)
                if quote_end < 0:
                    return None
                value = value + text[pos + (pos == field_start) : quote_end]
                pos = quote_end + 1
        elif text[pos] == ",":
            fields, value, pos = [*fields, value], "", pos + 1
            field_start = pos
        elif text.startswith(("\n", "\r\n"), pos):
            if pos > line_start:
                records.append([*fields, value])
            fields = []
            value = ""
            pos = text.index("\n", pos) + 1
            field_start = line_start = pos
        else:
            value, pos = value + text[pos], pos + 1
    return records


def test_parser_matches_reference_on_random_input(spark):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "b ",
        "\\",
        "é🌱",
        "\0",
        "$1",
        BOM,
    ]
    headers = ["job_url,title,company\n", f'{BOM}\r\n"job_url",title,"company"\r\n']
    contents = {
        f"raw/jobs_{n}.csv": rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for n in range(3000)
    }
    expected_records = Counter()
    expected_rejects = Counter()
    for path, text in contents.items():
        parsed = reference_parse_csv(text)
        if parsed is None or max(map(len, parsed)) > 3:
            expected_rejects[path, "malformed"] += 1
            continue
        for index, fields in enumerate(parsed[1:]):
            expected_records[
                path, index, *(field or None for field in [*fields, "", ""][:3])
            ] += 1

    records_df, rejects_df = csv_records.skip_bad_files(files(spark, contents))
    assert (
        bag(records_df, "path", "record_no", "job_url", "title", "company")
        == expected_records
    )
    assert bag(rejects_df) == expected_rejects


def test_reads_large_fields_and_many_records_without_truncation(spark):
    text = 'say "hi",\r\n' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    content = f"job_url,description\nbig,{quoted}\n" + "small,x\n" * 50_000
    files_df = files(spark, {"raw/jobs_1.csv": content})
    expected = [("big", text)] + [("small", "x")] * 50_000
    assert bag(csv_records.scan_history(files_df), "job_url", "description") == Counter(
        expected
    )

    batch_df = csv_records.latest_batch(files_df)
    assert values(batch_df) == expected
    assert (
        max(bag(batch_df.select(F.spark_partition_id())).values())
        == csv_records.RECORDS_PER_TASK
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    files_df = files(
        spark,
        {
            "raw/jobs_1.csv": "job_url,title,job_url\na,N/A,second",
            "raw/jobs_2.csv": "title,my note,job_url\nCook,call,b\nShort",
            "raw/jobs_3.csv": "Job_URL\nc",
            "raw/jobs_4.csv": "\n",
            "raw/notes.csv": "job_url\nd",
        },
    )
    records_df, rejects_df = csv_records.skip_bad_files(files_df)
    assert values(
        records_df.orderBy("path", "record_no"), "job_url", "title", "extra_columns"
    ) == [
        ("a", "N/A", {}),
        ("b", "Cook", {"my note": "call"}),
        (None, "Short", {"my note": None}),
    ]
    assert dict(values(rejects_df)) == {
        "raw/jobs_3.csv": "no_key",
        "raw/jobs_4.csv": "empty",
    }
    with_nulls_df = csv_records.scan_history(files_df, null_tokens=["N/A"])
    assert set(values(with_nulls_df, "title")) == {None, "Cook", "Short"}


def test_scan_batch_keeps_named_columns_and_resolves_name_collisions(spark):
    files_df = files(spark, {"x": "Job_URL,job_url,run_id,,a.b\n1,2,3,4,5"})
    batch_df = csv_records.scan_batch(files_df, "x")
    assert batch_df.first().asDict() == {
        "Job_URL_": "1",
        "job_url": "2",
        "run_id_": "3",
        "a.b": "5",
    }


@pytest.mark.parametrize("content", ["", "link\na", 'job_url\n"a', "job_url\na\nb,"])
def test_scan_batch_raises_on_invalid_file(spark, content):
    with pytest.raises(InvalidFileError):
        csv_records.scan_batch(files(spark, {"x": content}), "x")


def test_read_folder_returns_all_files_with_modification_times(spark, tmp_path):
    root = tmp_path / "my data+%41"
    contents = {
        "raw/jobs_b +%20.csv": f"{BOM}job_url\r\né",
        "raw/jobs_a 0.csv": "",
        "raw/old/x": "y",
    }
    for path, text in contents.items():
        write_file(root, path, text, modified=3600 if text else 7200)

    files_df = read_folder(spark, str(root))
    assert set(values(files_df, "path", "modified_at", "content")) == {
        (path, datetime(1970, 1, 1, 1 if text else 2), text)
        for path, text in contents.items()
    }
    assert latest_path(files_df, RAW_FILES) == "raw/jobs_a 0.csv"


def test_latest_batch_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(MissingInputError):
        csv_records.latest_batch(read_folder(spark, str(tmp_path / "absent")))


@pytest.mark.parametrize(
    "kept", [[], [" a,b ", " ", '"q"', "job_url", "x\ny", "x\r\ny", "#", "\\"]]
)
def test_ledger_csv_round_trip(spark, tmp_path, kept):
    write_ledger(urls(spark, *kept, *kept, None, ""), str(tmp_path / "ledger"))
    assert bag(scan_ledger(spark, str(tmp_path / "ledger")), "job_url") == Counter(kept)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_part_files_are_merged_into_one_sorted_file(
    spark, tmp_path, monkeypatch, as_if_large, is_mounted
):
    if is_mounted:
        monkeypatch.setattr(filesystem, "join_files", stop)
    else:
        monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    part_names = []
    original_child_names = filesystem.child_names

    def spy_child_names(*args) -> list[str]:
        part_names.extend(names := original_child_names(*args))
        return names

    monkeypatch.setattr(filesystem, "child_names", spy_child_names)
    job_urls = [f"u{n}" for n in range(500)]
    urls_df = urls(spark, *job_urls).withColumn("file", F.lit(0).cast("long"))
    write_named_files(
        urls_df, "file", {0: "seen.csv"}, str(tmp_path), [F.col("job_url")]
    )
    lines = (tmp_path / "seen.csv").read_text().splitlines()
    assert lines == [f'"{text}"' for text in ("job_url", *sorted(job_urls))]
    assert len(part_names) > 1


def test_reads_ledger_exceeding_binary_file_limit(spark, tmp_path):
    job_urls = [f"u{n}" + "\nmore" * (n % 3) for n in range(500)]
    write_file(
        tmp_path, "seen.csv", "".join(f'"{url}"\n' for url in ("job_url", *job_urls)), 1
    )
    limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with configured(spark, dict.fromkeys(limit_keys, "2000")):
        assert (
            values(scan_ledger(spark, str(tmp_path / "seen.csv")), "job_url")
            == job_urls
        )


def test_line_reader_matches_whole_file_reader(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    tokens = ["a", "é", '"', '"', '""', ",", "\n", "\n", "\r\n", "\r"]
    headers = ["job_url\n", f'{BOM}\r\n"a\nb",job_url,c\r\n', "job_url,b,c\n", BOM, ""]
    for n in range(80):
        body = "".join(rng.choices(tokens, k=rng.choice([0, 5, 20, 40])))
        write_file(tmp_path, f"raw/jobs_{n}.csv", headers[n % 5] + body, modified=1)

    def collect_outputs() -> list[Counter]:
        files_df = read_folder(spark, str(tmp_path))
        records, statuses = csv_records.stage_records(files_df)
        index = csv_records.url_index(files_df, RAW_FILES)
        reports = (
            csv_records.summarize_files(index),
            audit_files(files_df),
            header_drift(files_df),
        )
        fields = csv_records.parse_fields(records)
        fields = fields.withColumn("extra_columns", F.to_json("extra_columns"))
        return list(
            map(bag, (fields, statuses, csv_records.indexed_urls(index), *reports))
        )

    whole_file_outputs = collect_outputs()
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_lines, "LINES_PER_STRETCH", 3)
    monkeypatch.setattr(csv_lines, "RECORDS_PER_ROW", 2)
    assert collect_outputs() == whole_file_outputs


def test_reads_raw_file_exceeding_binary_file_limit_across_partitions(spark, tmp_path):
    rows = [(f"u{n}", 'say "hi",\r\n' * (n % 3) or None, str(n)) for n in range(25_000)]
    with (tmp_path / "jobs.csv").open("w", newline="") as stream:
        csv.writer(stream).writerows([("job_url", "description", "my note"), *rows])
    limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with configured(spark, dict.fromkeys(limit_keys, "100000")):
        batch_df = csv_records.scan_batch(read_folder(spark, str(tmp_path)), "jobs.csv")
        assert (
            values(batch_df) == rows
            and len(bag(batch_df.select(F.spark_partition_id()))) > 1
        )


def test_manually_edited_ledger_is_parsed_using_its_header(spark, tmp_path):
    write_file(
        tmp_path, "seen.csv", f"{BOM}note,job_url\r\nx,a\r\n\r\ny,\r\n,b", modified=1
    )
    assert values(scan_ledger(spark, str(tmp_path / "seen.csv")), "job_url") == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "content, error",
    [(None, MissingLedgerError), ("", InvalidFileError), ("url\na", InvalidFileError)],
)
def test_missing_or_invalid_ledger_raises_only_in_strict_mode(
    spark, tmp_path, content, error
):
    if content is not None:
        write_file(tmp_path, "seen.csv", content, modified=1)
    with pytest.raises(error):
        scan_ledger(spark, str(tmp_path / "seen.csv"))
    assert scan_ledger(spark, str(tmp_path / "seen.csv"), strict=False).isEmpty()


@pytest.mark.parametrize("records", ['a\n"b\nc\nd', "a\nhttp://x/?a=1,2"])
def test_malformed_ledger_raises_or_is_logged_and_skipped(
    spark, tmp_path, caplog, records
):
    write_file(tmp_path, "ledger/sound.csv", "job_url\nz", modified=1)
    write_file(tmp_path, "ledger/damaged.csv", f"job_url\n{records}", modified=1)
    with pytest.raises(InvalidFileError, match="open quote or an over-long record"):
        scan_ledger(spark, str(tmp_path / "ledger/damaged.csv"))
    assert values(
        scan_ledger(spark, str(tmp_path / "ledger"), strict=False), "job_url"
    ) == ["z"]
    assert "damaged.csv" in caplog.text


def test_parquet_round_trip_preserves_empty_url(spark, tmp_path):
    write_ledger(urls(spark, "", "a", None), str(tmp_path / "ledger"), "parquet")
    imported_df = scan_ledger(spark, str(tmp_path / "ledger"), "parquet")
    assert bag(imported_df, "job_url") == {"": 1, "a": 1}
