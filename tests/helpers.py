"""Helpers for building small test DataFrames and collecting results."""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postsieve.columns import FILES_SCHEMA
from postsieve.frames import create_small_df
from postsieve.operators import joins, settings
from postsieve.reports import titles
from postsieve.session import configured
from postsieve.sources import batch_table, compacting_table, csv_folder

DAY = date(2025, 4, 2)
NOON = datetime(2025, 4, 2, 12)
MINIMAL_RESULTS_SCHEMA = "seq long, run_id long, job_url string, date_posted date"


class Stopped(Exception):
    """A simulated job failure."""


def stop(*_args, **_kwargs) -> None:
    """Raise `Stopped`. Patch this over a step to simulate a failure at that point."""
    raise Stopped


def table(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    row_tuples = [
        tuple(map(row.get, column_names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_df(spark, schema, row_tuples)


def urls(spark: SparkSession, *job_urls: str | None) -> DataFrame:
    return table(spark, "job_url string", [(url,) for url in job_urls])


def results(spark: SparkSession, urls_by_run: dict[int, list[str | None]]) -> DataFrame:
    """Create a results DataFrame from each run's URLs, with `DAY` as the posting date."""
    pairs = [
        (run_id, url) for run_id, run_urls in urls_by_run.items() for url in run_urls
    ]
    return table(
        spark,
        MINIMAL_RESULTS_SCHEMA,
        [(seq, *pair, DAY) for seq, pair in enumerate(pairs)],
    )


def make_posting(posting_id: int, job_url: str | None, **overrides) -> dict:
    """Build a feed row that by default matches a search for "Cook" in "Port" at `NOON`."""
    defaults = {
        "site": "indeed",
        "title": "Cook",
        "location": "Port",
        "date_posted": DAY,
    }
    return {
        "posting_id": posting_id,
        "job_url": job_url,
        "listed_at": NOON,
        **defaults,
        **overrides,
    }


def files(spark: SparkSession, contents: dict[str, str]) -> DataFrame:
    """Create a files DataFrame with modification times increasing in input order."""
    rows = [
        (path, NOON + timedelta(minutes=i), text)
        for i, (path, text) in enumerate(contents.items())
    ]
    return table(spark, FILES_SCHEMA, rows)


def write_file(root: Path, path: str, text: str, modified: int) -> None:
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode())
    os.utime(target, (modified, modified))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) in row order, as scalars if one is given, else tuples."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def bag(rows: DataFrame, *columns: str) -> Counter:
    return Counter(values(rows, *columns))


@contextmanager
def bytes_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Count bytes Hadoop reads from local files. Disables vectored reads, which aren't counted."""
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in get_statistics()
            if stats.getScheme() == "file"
        )

    with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        before = get_total_bytes_read()
        yield lambda: after - before
        after = get_total_bytes_read()


@contextmanager
def beyond_every_limit(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, spark_conf):
        patch.setattr(joins, "ROWS_PER_SLICE", 5)
        patch.setattr(settings, "MAX_INLINE_ROWS", 1)
        patch.setattr(settings, "MAX_BROADCAST_ROWS", 1)
        patch.setattr(batch_table, "ROWS_PER_TASK", 0)
        patch.setattr(compacting_table, "MAX_LOOSE_ROWS", 20)
        patch.setattr(csv_folder, "WHOLE_FILE_BYTES", 2000)
        patch.setattr(titles, "MAX_GATHERED_PATTERNS", 8)
        yield
