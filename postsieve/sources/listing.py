"""List and read files on the executors when the directory is accessible through local file APIs."""

import os
from collections.abc import Iterator
from itertools import accumulate, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postsieve import filesystem
from postsieve.frames import create_small_df
from postsieve.shipping import ship_package

LISTING_SCHEMA = "location string, size long, millis long"

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_TASK = 128 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `location`, `size` and mtime (`millis`) for all files under `folder`, even empty ones.

    For a mounted directory, one task streams the paths, which is cheap, and the expensive stat
    calls run in parallel. Nothing is held on the driver, and each action repeats the listing.
    Other file systems are listed through Hadoop on the driver. A missing directory yields no rows.
    """
    mount_path = filesystem.mounted_path(spark, folder)
    if mount_path is None or not os.path.isdir(mount_path):
        return filesystem.list_files(spark, filesystem.literally(folder))
    ship_package(spark)
    paths_df = create_small_df(spark, "folder string", [(mount_path,)]).mapInArrow(
        _list_files, "location string"
    )
    repartitioned_df = paths_df.repartition(
        spark.sparkContext.defaultParallelism, "location"
    )
    return repartitioned_df.mapInArrow(_stat_files, LISTING_SCHEMA)


def fetch_files(files: DataFrame, mount_path: str, n_bytes: int) -> DataFrame:
    """Add each file's binary `content`, resolving its `path` relative to `mount_path`.

    Only the given files are opened, with no further listing. The files, totaling `n_bytes`, are
    repartitioned by path. The job fails if a file has been deleted since it was listed.
    """

    def add_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for contents in _read_content_batches(
                mount_path, batch["path"].to_pylist()
            ):
                yield batch.slice(offset, len(contents)).append_column(
                    "content", _to_binary_array(contents)
                )
                offset += len(contents)

    spark = files.sparkSession
    ship_package(spark)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    schema = StructType([*files.schema]).add("content", "binary")
    return files.repartition(n_partitions, "path").mapInArrow(add_content, schema)


def _read_content_batches(folder: str, paths: list[str]) -> Iterator[list[bytes]]:
    """Yield file contents in order, in batches of up to 1 MiB. A larger file gets its own batch."""
    buffer, buffered_bytes = [], 0
    for path in paths:
        content = Path(folder, path).read_bytes()
        if buffer and buffered_bytes + len(content) > _BYTES_PER_BATCH:
            yield buffer
            buffer, buffered_bytes = [], 0
        buffer.append(content)
        buffered_bytes += len(content)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _to_binary_array(contents: list[bytes]) -> pa.Array:
    """Build an Arrow array over the concatenated bytes, which is zero-copy for a single file.

    `pa.array` would grow its buffer by doubling, in a memory pool the worker keeps after the task.
    """
    offsets = pa.array(accumulate(map(len, contents), initial=0), pa.int32()).buffers()[
        1
    ]
    buffers = [None, offsets, pa.py_buffer(b"".join(contents))]
    return pa.Array.from_buffers(pa.binary(), len(contents), buffers)


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for paths in map(_walk, batch["folder"].to_pylist()):
            while chunk := list(islice(paths, _NAMES_PER_BATCH)):
                yield pa.record_batch({"location": chunk})


def _walk(folder: str) -> Iterator[str]:
    """Yield file paths recursively, skipping names that start with `.` or `_`, as Spark does."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if not entry.name.startswith((".", "_")):
                yield from _walk(entry.path) if entry.is_dir() else [entry.path]


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_stats = []
        for location in batch["location"].to_pylist():
            try:
                stat_result = os.stat(location)
            except FileNotFoundError:
                continue
            file_stats.append(
                (location, stat_result.st_size, stat_result.st_mtime_ns // 10**6)
            )
        if file_stats:
            yield pa.record_batch(
                list(zip(*file_stats)), ["location", "size", "millis"]
            )
