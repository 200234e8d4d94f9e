"""Tests that Python workers use bounded memory when processing files. All files are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from postsieve.sources import csv_folder
from postsieve.sources.csv_records import inspect_files
from postsieve.sources.listing import fetch_files
from tests.helpers import table, values


def test_files_are_fetched_in_1mb_batches_without_copying_into_arrow(
    spark, tmp_path, monkeypatch
):
    sizes = [0, *[300_000] * 30, 5_000_000, 0, 7]
    contents = {f"{n}.csv": bytes([n]) * size for n, size in enumerate(sizes)}
    for path, content in contents.items():
        (tmp_path / path).write_bytes(content)
    paths_df = table(spark, "path string", zip(contents))
    captured_funcs = []
    map_in_arrow = type(paths_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(paths_df), "mapInArrow", spy_map_in_arrow)
    assert dict(values(fetch_files(paths_df, str(tmp_path), sum(sizes)))) == contents

    baseline_bytes = pa.total_allocated_bytes()
    for batch in captured_funcs[0]([pa.record_batch({"path": list(contents)})]):
        assert len(batch) == 1 or batch["content"].nbytes <= 1 << 20
        assert pa.total_allocated_bytes() - baseline_bytes < 100_000


def test_large_file_with_long_lines_is_sent_to_python_in_1mb_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 0)
    lines = [f"u{n},{'x' * 10_000}" for n in range(380)]
    (tmp_path / "jobs.csv").write_text("\n".join(["job_url,description", *lines]))
    files_df = csv_folder.read_folder(spark, str(tmp_path / "jobs.csv"))
    map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 1_200_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_with_size_check)
    records_df = inspect_files(files_df).select("first_record", F.posexplode("records"))
    assert sorted(
        (offset + pos, text) for offset, pos, text in values(records_df)
    ) == list(enumerate(lines))
