"""Read records from a DataFrame of CSV files, using each file's own header.

A file is valid, with status `ok`, unless it is `empty`, `malformed` (an unclosed quote, or a record
with more fields than the header) or has `no_key` (no `job_url` column). Invalid files produce no
records.

Quoted fields can contain line breaks, so it is cheapest to split a file into records in the task
that reads it. Large files are handled by `csv_lines`. Field parsing is most of the work and is a
separate step, so a job can materialize the raw records and repartition or filter them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.columns import BATCH_COLUMNS, POSTING_TYPES
from postsieve.errors import MissingInputError, InvalidFileError
from postsieve.frames import estimate_size_bytes
from postsieve.functions import csv_text
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize, materialize_with_metrics
from postsieve.sources.csv_folder import RAW_FILES, latest_path, matches, with_sizes
from postsieve.sources.csv_lines import inspect_large_files

# A single file with more records than this is repartitioned, preserving order, before parsing.
RECORDS_PER_TASK = 10_000
_MAX_TASKS = 20_000
# Spark's minimum input split size when reading a stored table.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Column metadata key for the column's original name in the CSV header.
HEADER_NAME = "header_name"

_METADATA_COLUMNS = ("path", "modified_at", "size", "status")


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's `size`, `status`, `header` names and raw `records`.

    A large file spans several rows. `first_record` is the number of records in its preceding rows.
    """
    return _union_large_files(
        _inspect_loaded_files(_repartition_for_parsing(files)), files
    )


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per record for `parse_fields`, with file, 0-based `record_no` and `job_url`.

    A file without records produces one row with a null `record_no`, which preserves its status.
    """
    batch_columns = F.lit(list(BATCH_COLUMNS))
    extra_columns = F.array_except(F.array_compact("header"), batch_columns)
    extra_positions = F.map_from_arrays(
        extra_columns, F.transform(extra_columns, _header_position)
    )
    return (
        inspect_files(files)
        .withColumns(
            {
                "positions": F.transform(batch_columns, _header_position),
                "extra_positions": extra_positions,
            }
        )
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .withColumn("record_no", F.col("first_record") + F.col("record_no"))
        .withColumn(
            "job_url", csv_text.field_at(F.col("record"), _header_position("job_url"))
        )
        .withColumn("job_url", csv_text.field_value(F.col("job_url")))
        .drop("size", "header", "records", "first_record")
    )


def stage_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `split_records` and return the records and each file's `path` and `status`."""
    staged = materialize(split_records(files), "records")
    statuses = staged.filter(F.zeroifnull("record_no") == 0).select("path", "status")
    return staged.filter(F.col("record_no").isNotNull()), statuses


def parse_fields(
    records: DataFrame,
    null_tokens: Sequence[str] = (),
    *,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse raw records into the batch columns, as strings, and a map of `extra_columns`.

    Only empty fields are null, unless `null_tokens` such as `N/A` are given. With
    `keep_empty_files`, a file without records yields one row with a null `record_no` and no values.
    """
    batch_columns = [
        _value_at(F.col("positions")[i]).alias(name)
        for i, name in enumerate(BATCH_COLUMNS)
    ]
    extra_columns = F.transform_values(
        "extra_positions", lambda _name, position: _value_at(position)
    )
    if not keep_empty_files:
        records = records.filter(F.col("record_no").isNotNull())
    return _with_values(records, null_tokens).select(
        "path",
        "modified_at",
        "record_no",
        *batch_columns,
        extra_columns.alias("extra_columns"),
    )


def get_rejected_files(statuses: DataFrame) -> DataFrame:
    """Return the `path` and `status` of each invalid file."""
    return statuses.filter(F.col("status") != "ok").select("path", "status")


def scan_history(
    files: DataFrame, glob: str = RAW_FILES, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read the records of all valid files matching `glob` as strings, with their source `path`."""
    return parse_fields(split_records(files.filter(matches(glob))), null_tokens)


def skip_bad_files(
    files: DataFrame, glob: str = RAW_FILES
) -> tuple[DataFrame, DataFrame]:
    """Return the `scan_history` records and the rejected files, reading each file only once."""
    records, statuses = stage_records(files.filter(matches(glob)))
    return parse_fields(records), get_rejected_files(statuses)


def cast_posting_columns(records: DataFrame) -> DataFrame:
    """Cast the posting columns to their schema types. Unparseable values become null."""
    return records.withColumns(
        {
            name: csv_text.try_parse_value(F.col(name), data_type)
            for name, data_type in POSTING_TYPES.items()
            if data_type != "string" and name in records.columns
        }
    )


def url_index(files: DataFrame, glob: str) -> DataFrame:
    """Return each matching file's `size`, `status` and, if it is valid, distinct `urls`.

    A large file spans several rows with disjoint sets of URLs.
    """
    fields = F.transform(
        "records", lambda record: csv_text.field_at(record, _header_position("job_url"))
    )
    urls = F.array_distinct(F.array_compact(F.transform(fields, csv_text.field_value)))
    files = files.filter(matches(glob))
    index = _inspect_loaded_files(_repartition_for_parsing(files)).select(
        *_METADATA_COLUMNS, _prevent_inlining(urls).alias("urls")
    )
    if (large_files := inspect_large_files(files)) is None:
        return index
    bucket = F.pmod(F.xxhash64("url"), F.ceil(F.col("size") / _MIN_SPLIT_BYTES))
    grouped = large_files.select(
        *_METADATA_COLUMNS, F.explode_outer(urls).alias("url")
    ).groupBy(*_METADATA_COLUMNS, bucket)
    return union_by_name(
        index, grouped.agg(F.collect_set("url").alias("urls")).select(index.columns)
    )


def summarize_files(index: DataFrame) -> DataFrame:
    """Aggregate a `url_index` to one row per file with its URL count, `n_urls` (null if invalid)."""
    n_urls = F.when(F.col("status") == "ok", F.sum(F.array_size("urls")))
    return index.groupBy(*_METADATA_COLUMNS).agg(n_urls.alias("n_urls"))


def indexed_urls(index: DataFrame) -> DataFrame:
    """Explode a `url_index` into one row per file and `job_url`."""
    return index.select("path", "modified_at", F.explode("urls").alias("job_url"))


def scan_batch(files: DataFrame, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read one file's records as strings, keeping all its columns. The file is split only once.

    Column name collisions are resolved by appending underscores: Spark column names are
    case-insensitive, and `run_id` is reserved as the partition column of stored batches.

    Raises:
        MissingInputError: the file does not exist.
        InvalidFileError: the file is invalid or is missing a `required` column.
    """
    file_df = files.filter(F.col("path") == path)
    raw_records = _union_large_files(_inspect_loaded_files(file_df), file_df).select(
        F.struct("status", "header").alias("file"),
        "first_record",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    raw_records, metrics = materialize_with_metrics(
        raw_records, "records", file=F.max("file"), n_records=F.count("record")
    )
    if (file_info := metrics["file"]) is None:
        raise MissingInputError(f"{path} does not exist")
    if file_info.status in ("empty", "malformed"):
        raise InvalidFileError(f"{path} is {file_info.status}")
    if missing_columns := sorted({"job_url", *required} - set(file_info.header)):
        raise InvalidFileError(f"{path} has no column {', '.join(missing_columns)}")
    columns = [
        _value_at(file_info.header.index(name) + 1).alias(
            alias, metadata={HEADER_NAME: name}
        )
        for name, alias in _build_column_aliases(file_info.header).items()
    ]
    records = raw_records.filter(F.col("record_no").isNotNull()).drop("file")
    if metrics["n_records"] > RECORDS_PER_TASK:
        record_index = F.col("first_record") + F.col("record_no")
        partition_size = max(RECORDS_PER_TASK, metrics["n_records"] // _MAX_TASKS)
        partition_id = (record_index / partition_size).cast("int")
        n_partitions = metrics["n_records"] // partition_size + 1
        records = records.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(record_index)
    return _with_values(records).select(*columns)


def latest_batch(files: DataFrame, glob: str = RAW_FILES) -> DataFrame:
    """Read the most recently modified file matching `glob` with `scan_batch`."""
    return scan_batch(files, latest_path(files, glob))


def _repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition a small archive, as highly compressed text would get too few parsing tasks."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(files) < parallelism * _MIN_SPLIT_BYTES
    return files.repartition(parallelism, "path") if is_small else files


def _union_large_files(inspected: DataFrame, files: DataFrame) -> DataFrame:
    large_files = inspect_large_files(files)
    return (
        inspected
        if large_files is None
        else union_by_name(inspected, large_files.select(inspected.columns))
    )


def _inspect_loaded_files(files: DataFrame) -> DataFrame:
    """Return the `inspect_files` rows for files whose `content` is already loaded."""
    content = F.col("content")
    files = with_sizes(
        files.filter(F.isnull("location")) if "location" in files.columns else files
    )
    header_fields = csv_text.split_fields(csv_text.first_record(content))
    with_header = files.withColumn(
        "header", _prevent_inlining(F.transform(header_fields, csv_text.field_value))
    )
    with_lines = with_header.withColumn(
        "lines", _prevent_inlining(csv_text.split_records(content, F.size("header")))
    )
    status = (
        F.when(F.size("lines") == 0, "empty")
        .when(F.element_at("lines", -1) == "", "malformed")
        .when(F.array_contains("header", "job_url"), "ok")
        .otherwise("no_key")
    )
    records = F.when(status == "ok", F.slice("lines", 2, F.size("lines")))
    inspected = with_lines.withColumns(
        {"status": status, "records": records, "first_record": F.lit(0)}
    )
    return inspected.select(*_METADATA_COLUMNS, "header", "records", "first_record")


def _prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it."""
    return F.explode(F.array(value))


def _header_position(name: Column | str) -> Column:
    """Return the 1-based position of a column's first occurrence in the header, or 0 if absent."""
    return F.array_position("header", name).cast("int")


def _with_values(records: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    values = F.transform(csv_text.split_fields(F.col("record")), csv_text.field_value)
    if null_tokens:
        values = F.transform(
            values, lambda value: F.when(~value.isin(*null_tokens), value)
        )
    return records.withColumn("values", _prevent_inlining(values))


def _value_at(position: Column | int) -> Column:
    return F.get("values", position - 1)


def _build_column_aliases(header: Sequence[str | None]) -> dict[str, str]:
    names = list(dict.fromkeys(name for name in header if name))
    used_names = {"run_id", *(name for name in names if name in BATCH_COLUMNS)}
    aliases = {}
    for name in names:
        alias = name
        while name not in BATCH_COLUMNS and alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        aliases[name] = alias
    return aliases
