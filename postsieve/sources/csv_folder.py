"""Read a folder of CSV files as a table with one row per file: `path`, `modified_at`, `content`.

File-based jobs take this table as input, so they work the same on a filesystem folder, a file
stream or a folder archived to Parquet. Paths are relative to the folder, and timestamps are in UTC.

Files read from a filesystem also have a `size`. A file too large for a single task has a `location`
instead of `content`, which `csv_records` uses to read it in parallel.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.columns import FILES_SCHEMA
from postsieve.errors import MissingInputError
from postsieve.filesystem import literally
from postsieve.frames import create_empty_df, create_small_df
from postsieve.operators.joins import prefilter_by_keys
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize_with_metrics
from postsieve.session import configured, clone_session
from postsieve.sources.listing import fetch_files, list_files

# Locations of the raw batches, reports and ledger within a data folder.
RAW_FILES = "raw/jobs_*.csv"
OUTPUT_FILES = "output/jobs_new_*.csv"
LEDGER_FILE = "seen_jobs.csv"

# By default a file stream ignores files more than a week older than the newest one it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Larger files are split across tasks, which requires extra processing steps.
WHOLE_FILE_BYTES = 32 << 20
# Maximum number of paths passed to Spark's reader, which lists them on the driver. Above this,
# executors open the files directly if the folder is mounted; otherwise a full scan is filtered.
MAX_NAMED_FILES = 20_000

_FILE_LISTING_SCHEMA = f"{FILES_SCHEMA}, size long, location string"
_BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


@dataclass(frozen=True)
class DataFolder:
    """A filesystem folder that lets jobs list files first and then read only those they need."""

    spark: SparkSession
    root: str

    def listing(self, glob: str) -> DataFrame:
        """List the `path`, `modified_at` and `size` of matching files without opening them."""
        files = list_files(self.spark, f"{self.root}/{glob.rpartition('/')[0]}")
        return _normalize_listing(files, self.root).filter(matches(glob))

    def read(self, glob: str, selected: DataFrame | None = None) -> DataFrame:
        """Read the files matching `glob`, or only the `selected` subset of the listing."""
        mount_path = filesystem.mounted_path(self.spark, self.root)
        if selected is None:
            if mount_path and self.listing(glob).count() > MAX_NAMED_FILES:
                return self._fetched(self.listing(glob), mount_path)
            return read_folder(self.spark, self.root).filter(matches(glob))
        millis = F.expr(f"timestampdiff(MILLISECOND, {_EPOCH}, modified_at)")
        entries = selected.select("path", "size", millis).take(MAX_NAMED_FILES + 1)
        if len(entries) > MAX_NAMED_FILES:
            return (
                self._fetched(selected, mount_path)
                if mount_path
                else _filter_to_listed(self.read(glob), selected)
            )
        root = filesystem.get_qualified_path(self.spark, self.root)
        empty = [
            (f"{root}/{path}", size, millis)
            for path, size, millis in entries
            if not size
        ]
        empty = create_small_df(
            self.spark, "location string, size long, millis long", empty
        )
        non_empty = [f"{root}/{path}" for path, size, _ in entries if size]
        return union_by_name(
            _with_content(self.spark, self.root, non_empty),
            _find_empty_files(empty, self.root),
        )

    def latest(self, glob: str) -> DataFrame:
        """Read the most recently modified matching file as a table with at most one row."""
        return self.read(glob, _sort_latest_first(self.listing(glob)).limit(1))

    def _fetched(self, selected: DataFrame, mount_path: str) -> DataFrame:
        """Read any number of selected files without collecting their paths to the driver."""
        is_small = F.col("size") <= _whole_file_limit(self.spark)
        selected, metrics = materialize_with_metrics(
            selected.select("path", "modified_at", "size"),
            "listing",
            n_bytes=F.sum(F.when(is_small, F.col("size"))),
        )
        small = fetch_files(
            selected.filter(is_small), mount_path, metrics["n_bytes"] or 0
        )
        root = filesystem.get_qualified_path(self.spark, self.root)
        large = selected.filter(~is_small).withColumn(
            "location", F.concat(F.lit(f"{root}/"), "path")
        )
        return union_by_name(small.withColumn("content", _content_text()), large)


@dataclass(frozen=True)
class Archive:
    """A table of archived files that can be listed and read like a `DataFolder`."""

    files: DataFrame

    def listing(self, glob: str) -> DataFrame:
        """List the `path`, `modified_at` and `size` of matching files without parsing them."""
        return self.read(glob).select("path", "modified_at", "size")

    def read(self, glob: str, selected: DataFrame | None = None) -> DataFrame:
        """Read the files matching `glob`, or only the `selected` subset of the listing."""
        files = with_sizes(self.files).filter(matches(glob))
        return files if selected is None else _filter_to_listed(files, selected)


def with_sizes(files: DataFrame) -> DataFrame:
    """Add a `size` column with each file's size in bytes, unless it already exists."""
    return (
        files if "size" in files.columns else files.withColumn("size", _content_size())
    )


def matches(glob: str) -> Column:
    """Build a case-sensitive glob predicate on `path`, where `*` does not match slashes."""
    pattern = "[^/]*".join(re.escape(part) for part in glob.split("*"))
    return F.col("path").rlike(rf"\A{pattern}\z")


def latest_path(files: DataFrame, glob: str) -> str:
    """Return the matching path with the latest modification time, breaking ties by highest path."""
    latest = _sort_latest_first(files.filter(matches(glob))).select("path").first()
    if latest is None:
        raise MissingInputError(f"no file matches {glob}")
    return latest.path


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root`, which may be a single file. A missing path yields no rows.

    Filters on `path` are pushed down to the listing, so excluded files are never opened.
    """
    if not filesystem.exists(spark, root):
        return create_empty_df(spark, _FILE_LISTING_SCHEMA)
    return union_by_name(
        _with_content(spark, root, [root]),
        _find_empty_files(list_files(spark, root), root),
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], root: str | None = None
) -> DataFrame:
    """Read individual files, optionally relative to `root`, keeping each `path` as given.

    Raises:
        MissingInputError: one of the paths is not a file.
    """
    resolved = {path: f"{root}/{path}" if root else path for path in paths}
    for full_path in resolved.values():
        if not filesystem.is_file(spark, full_path):
            raise MissingInputError(f"the file {full_path} does not exist")
    return union_by_name(
        *(
            read_folder(spark, resolved[p]).withColumn("path", F.lit(p))
            for p in resolved
        )
    )


def watch_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the listing of a folder's non-empty raw files without opening them.

    Files must arrive by atomic rename. Each micro-batch includes all new files, because Spark
    would otherwise split files with equal timestamps across micro-batches in arbitrary order.
    """
    folder, _, glob = RAW_FILES.rpartition("/")
    settings = {**_listing_settings(spark), "spark.sql.files.openCostInBytes": "4k"}
    reader = clone_session(spark, settings).readStream.options(
        pathGlobFilter=glob, **WATCH_OPTIONS
    )
    # Spark lists each glob match separately. This glob matches only the folder, once it exists.
    stream = reader.load(
        f"{literally(root)}/{{{folder}}}", "binaryFile", _BINARY_SCHEMA
    )
    return _normalize_listing(_with_file_metadata(stream), root).filter(
        matches(RAW_FILES)
    )


def scanned_location() -> Column:
    """Return a scanned row's source file path, URL-decoded for use with Spark's readers."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    """Cap listing tasks. By default Spark runs one per path, up to 10,000, just to get sizes."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


def _content_size() -> Column:
    return F.octet_length("content").cast("long")


def _content_text() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def _whole_file_limit(spark: SparkSession) -> int:
    return min(
        WHOLE_FILE_BYTES, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )


def _sort_latest_first(files: DataFrame) -> DataFrame:
    return files.orderBy(F.desc("modified_at"), F.desc("path"))


def _filter_to_listed(files: DataFrame, selected: DataFrame) -> DataFrame:
    return prefilter_by_keys(files, selected, ["path"]).join(
        selected, "path", "left_semi"
    )


def _with_content(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read the files at or under `paths`. Spark returns no rows for empty files."""
    if not paths:
        return create_empty_df(spark, _FILE_LISTING_SCHEMA)
    globs = list(map(literally, paths))
    with configured(spark, _listing_settings(spark)):
        files = _with_file_metadata(
            spark.read.load(globs, "binaryFile", recursiveFileLookup=True)
        )
    limit = _whole_file_limit(spark)
    content = _content_text().alias("content")
    return union_by_name(
        _normalize_listing(files.filter(F.col("size") <= limit), root, content),
        _normalize_listing(
            files.filter(F.col("size") > limit), root, F.col("location")
        ),
    )


def _find_empty_files(files: DataFrame, root: str) -> DataFrame:
    empty = _normalize_listing(
        files.filter(F.col("size") == 0), root, F.lit("").alias("content")
    )
    return empty.filter(~F.col("path").rlike(r"(?:\A|/)[_.]"))


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    millis = F.unix_millis("modificationTime")
    return scan.withColumns(
        {"location": scanned_location(), "size": scan.length, "millis": millis}
    )


def _normalize_listing(
    files: DataFrame, root: str, *extra_columns: Column
) -> DataFrame:
    prefix = filesystem.get_absolute_path(files.sparkSession, root).rstrip("/") + "/"
    absolute_path = F.regexp_replace("location", r"\A[^/]*:(?://[^/]*)?", "")
    return files.select(
        F.substr(absolute_path, F.lit(len(prefix) + 1)).alias("path"),
        F.expr(f"{_EPOCH} + millis * INTERVAL 1 MILLISECOND").alias("modified_at"),
        "size",
        *extra_columns,
    )
