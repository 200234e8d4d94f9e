"""Write rows to single CSV files with explicit names, matching the data folder layout."""

import os
import re
import shutil
import time
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.frames import quoted, create_small_df
from postsieve.functions.csv_text import format_record
from postsieve.operators.unions import union_by_name
from postsieve.shipping import ship_package
from postsieve.sources.csv_records import HEADER_NAME
from postsieve.sources.listing import list_files


def write_named_files(
    df: DataFrame,
    id_column: str,
    file_names: Mapping[int, str],
    folder: str,
    order_by: Sequence[Column],
    as_latest: bool = False,
) -> None:
    """Write one file per id in `file_names`: a header, then any rows sorted by `order_by`.

    One job writes the sorted lines as part files of roughly equal size. A single part is renamed,
    and multiple parts are concatenated first. Each file is moved into place atomically, so readers
    never see a partial file, and modification times increase with the id. With `as_latest`, they
    are also later than those of all existing files in the folder, regardless of clock skew.
    """
    spark = df.sparkSession
    fields = [field for field in df.schema if field.name != id_column]
    record = format_record(
        (F.col(quoted(field.name)), field.dataType) for field in fields
    )
    header_names = (field.metadata.get(HEADER_NAME, field.name) for field in fields)
    header = ",".join('"' + name.replace('"', '""') + '"' for name in header_names)
    headers = create_small_df(spark, f"{id_column} long", zip(file_names))
    lines = union_by_name(
        df.withColumns({"_line": record, "_is_record": F.lit(True)}),
        headers.withColumns({"_line": F.lit(header), "_is_record": F.lit(False)}),
    )
    sort_keys = [id_column, "_is_record", *(order_by or ["_line"])]
    lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    staging, cleanup = filesystem.make_temporary_folder(spark, folder, "_staging")
    try:
        lines.select(id_column, "_line").write.partitionBy(id_column).text(
            f"{staging}/files"
        )
        file_ids = sorted(file_names)
        merged_paths = _merge_part_files(
            spark, [f"{staging}/files/{id_column}={n}" for n in file_ids]
        )
        base_millis = time.time_ns() // 10**6 - len(file_names)
        if as_latest:
            base_millis = max(
                base_millis,
                list_files(spark, folder).agg(F.max("millis")).first()[0] or 0,
            )
        for offset, (file_id, path) in enumerate(zip(file_ids, merged_paths), start=1):
            filesystem.atomic_replace(
                spark, path, f"{folder}/{file_names[file_id]}", base_millis + offset
            )
    finally:
        cleanup()


def _merge_part_files(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Concatenate each folder's part files in order and return one file path per folder."""
    merged_paths, parts_by_target = [], {}
    for folder in folders:
        part_names = sorted(
            filesystem.child_names(spark, folder), key=_parse_part_number
        )
        merged_paths.append(f"{folder}/{'whole' if part_names[1:] else part_names[0]}")
        if part_names[1:]:
            parts_by_target[merged_paths[-1]] = [
                f"{folder}/{name}" for name in part_names
            ]
    if parts_by_target and filesystem.mounted_path(spark, folders[0]):
        _concat_on_executors(spark, parts_by_target)
    else:
        for merged_path, parts in parts_by_target.items():
            filesystem.join_files(spark, parts, merged_path)
    return merged_paths


def _concat_on_executors(
    spark: SparkSession, parts_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Copy each part to its own byte range of the target, so tasks are parallel and idempotent."""
    copies, n_bytes = [], 0
    for merged_path, parts in parts_by_target.items():
        filesystem.create_mark(spark, merged_path)
        target, *sources = (
            filesystem.mounted_path(spark, path) for path in (merged_path, *parts)
        )
        *offsets, size = accumulate(map(os.path.getsize, sources), initial=0)
        copies += [(source, target, offset) for source, offset in zip(sources, offsets)]
        n_bytes += size
    ship_package(spark)
    copies = create_small_df(spark, "source string, target string, offset long", copies)
    (n_copied,) = (
        copies.mapInArrow(_copy_parts, "n_bytes long").agg(F.sum("n_bytes")).first()
    )
    if n_copied != n_bytes:
        raise OSError(f"the executors joined {n_copied} bytes of {n_bytes}")


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for copy in (row for batch in batches for row in batch.to_pylist()):
        with open(copy["source"], "rb") as source, open(
            copy["target"], "r+b"
        ) as target:
            target.seek(copy["offset"])
            shutil.copyfileobj(source, target)
            n_bytes = source.tell()
        yield pa.record_batch({"n_bytes": [n_bytes]})


def _parse_part_number(name: str) -> tuple[int, int]:
    """Parse the task number and the per-task file index from a part file name."""
    task_number, file_index = re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()
    return int(task_number), int(file_index)
