"""Tests for batch tables, keyed tables and scratch folders."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.operators.cleaning import newest_first_order
from postsieve.scratch import scratch_folder, scratch_scope
from postsieve.sources import batch_table
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.keyed_table import KeyedTable
from tests.helpers import DAY, MINIMAL_RESULTS_SCHEMA, bag, results, table, urls, values


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwrite_replaces_only_target_batches_even_when_empty(
    spark, tmp_path, file_format
):
    batches = BatchTable(spark, str(tmp_path), file_format=file_format)
    batches.write_all(results(spark, {1: ["a"], 2: ["b"], 3: ["c"]}))
    stored = batches.write_all(results(spark, {2: ["x"]}), ids=[2, 3, 4])

    assert stored.sizes == {2: 1, 3: 0, 4: 0}
    assert sorted(values(batches.read(), "run_id", "job_url")) == [(1, "a"), (2, "x")]
    for batch_id in (3, 4):
        empty_df = spark.read.load(batches.folder(batch_id), file_format, header=True)
        assert empty_df.isEmpty() and "job_url" in empty_df.columns


def test_failed_write_leaves_existing_batches_unchanged(spark, tmp_path):
    batches = BatchTable(spark, str(tmp_path))
    batches.write(urls(spark, "a"), 1)
    failing_df = spark.range(0, 8, 1, 2).select(
        F.when(F.col("id") < 7, "b").otherwise(F.raise_error("lost")).alias("job_url")
    )
    for batch_id in (1, 2):
        with pytest.raises(Exception, match="lost"):
            batches.write(failing_df, batch_id)
    assert values(batches.read()) == [("a", 1)]


def test_batches_beyond_per_write_limit_are_written_and_counted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_BATCHES_PER_WRITE", 2)
    batches = BatchTable(spark, str(tmp_path))
    stored = batches.write_all(
        results(spark, {n: ["a"] * (n + 2) for n in range(-1, 4)})
    )
    assert stored.sizes == batches.sizes() == {n: n + 2 for n in range(-1, 4)}
    assert bag(stored.rows, "run_id") == stored.sizes


def test_batch_table_appends_to_table_partitioned_by_plain_spark(spark, tmp_path):
    results(spark, {1: ["a", "b"]}).write.parquet(
        str(tmp_path / "old"), partitionBy="run_id"
    )
    batches = BatchTable(spark, str(tmp_path / "old"))
    batches.write_next(urls(spark, "c"))
    assert batches.sizes() == {1: 2, 2: 1}


def test_repeated_replace_retains_last_two_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["job_url"])
    for version in range(4):
        keyed_table.replace(urls(spark, f"u{version}"), version)
    assert sorted(path.name for path in tmp_path.glob("snapshots/v*")) == [
        "version=2",
        "version=3",
    ]
    assert values(keyed_table.read(before=3)) == [("u2",)]


def test_batch_is_sorted_newest_first_across_part_files(spark, tmp_path, as_if_large):
    days = [DAY - timedelta(days=n * 7 % 40) for n in range(200)]
    df = table(
        spark,
        MINIMAL_RESULTS_SCHEMA,
        [(n, n % 2, f"u{n}", day) for n, day in enumerate(days)],
    )
    batches = BatchTable(spark, str(tmp_path))
    batches.write_all(df, order=newest_first_order(df))
    batches.write(df, 2, newest_first_order(df))

    for batch_id, expected in enumerate([days[::2], days[1::2], days]):
        part_files = sorted(Path(batches.folder(batch_id)).glob("*.parquet"))
        columns = [pq.ParquetFile(path).read()["date_posted"] for path in part_files]
        actual = [day for column in columns for day in column.to_pylist()]
        assert len(part_files) > 1
        assert actual == sorted(expected, reverse=True)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\\",
        " ",
        "#",
        "é🌱",
        "N/A",
        "null",
        "\0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(2000)]
    texts.append("x" * 10**6)
    rows = [
        (text, n / 7, n % 2 == 0, date(1500 + n, 1, 1), text)
        for n, text in enumerate(texts)
    ]
    rows.append((None,) * 5)
    schema = "first string, number double, flag boolean, day date, last string"
    exports = BatchTable(spark, str(tmp_path), file_format="csv")
    stored = exports.write(table(spark, schema, rows), 1)
    assert bag(stored.rows.drop("run_id")) == Counter(rows)


def test_upserts_match_dict_updates_across_snapshots_and_replays(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    changes = [{"a": 1, None: 1}, {"b": 2}, {"b": None, None: 3}, {"a": 4}, {}]
    for version, change in enumerate(changes):
        for _attempt in range(2 if version in (0, 2, 3) else 1):
            keyed_table.upsert(
                table(spark, "key string, value int", list(change.items())), version
            )
        expected |= change
        assert bag(keyed_table.read()) == Counter(expected.items())
    assert sorted(path.name for path in tmp_path.glob("snapshots/v*")) == [
        "version=0",
        "version=3",
    ]


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folder != scratch_folder(spark, "test")


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    before_scope = scratch_folder(spark, "test")
    with scratch_scope():
        in_scope = scratch_folder(spark, "test")
    after_scope = scratch_folder(spark, "test")
    assert [
        path
        for path in (before_scope, in_scope, after_scope)
        if not filesystem.exists(spark, path)
    ] == [in_scope]


def test_scratch_folder_requires_shared_warehouse_without_checkpoint_dir(
    spark, tmp_path
):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": str(tmp_path)}
        return SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert scratch_folder(make_stub_session("local[2]"), "test").startswith(
        f"file:{tmp_path}/scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "test")
