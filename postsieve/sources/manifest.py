"""Manifest of a folder's raw files, used to read only new and changed files."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.operators.joins import prefilter_by_keys
from postsieve.operators.novelty import distinct_keys
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize, materialize_with_metrics
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.csv_folder import RAW_FILES, Archive, DataFolder
from postsieve.sources.csv_records import summarize_files, indexed_urls, url_index
from postsieve.sources.keyed_table import KeyedTable

_METADATA_SCHEMA = "path string, modified_at timestamp_ntz, size long, status string"
_FILES_SCHEMA = f"{_METADATA_SCHEMA}, n_urls long, scan long, change string"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, urls array<string>, scan long"


@dataclass(frozen=True)
class Scan:
    """The diff between a folder and its manifest. It takes effect only once committed.

    Attributes:
        number: the scan's sequence number among committed scans.
        index: the `url_index` of the new and changed files.
        files: the `path`, `modified_at`, `size`, `status`, `n_urls` and `change` of every file.
            `change` is `new`, `changed`, `unchanged` or `removed`. Removed files keep their last
            known metadata.
        has_changes: False if every file is known to be unchanged.
    """

    number: int
    index: DataFrame
    files: DataFrame
    has_changes: bool


class _ScanTotals(NamedTuple):
    """File and distinct URL counts as of a scan, encoded in the name of an empty marker file."""

    scan: int
    n_files: int
    n_urls: int


class Manifest:
    """Tracks each raw file's path, size, modification time, status and URLs as of its last read.

    Changes are detected by size or modification time. A commit writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tallies = f"{path}/tallies"
        self._files = KeyedTable(spark, f"{path}/files", ["path"])
        self._index = BatchTable(spark, f"{path}/urls", "scan")

    def files(self) -> DataFrame:
        """Return the files as of the last commit, with the number of the `scan` that read each."""
        return (
            self._files.read(_FILES_SCHEMA).filter("change != 'removed'").drop("change")
        )

    def urls(self) -> DataFrame:
        """Return each `path` and `job_url` of the tracked files, without reading the raw files."""
        return self._urls_of(self._index.ids())

    def count_urls(self) -> int:
        """Count the distinct URLs in the tracked files, persisting the count for incremental reuse.

        If nothing has changed since the last count, no data is read. If files were only added, the
        older URLs are prefiltered by the added ones before any shuffle. Otherwise a full recount runs.
        """
        latest_scan = self._files.latest_version() or 0
        markers = filesystem.child_names(self._spark, self._tallies)
        cached = max(
            (_ScanTotals(*map(int, name.split("_"))) for name in markers),
            default=_ScanTotals(0, 0, 0),
        )
        if cached.scan == latest_scan:
            return cached.n_urls
        was_counted = F.col("scan") <= cached.scan
        n_files, n_counted = (
            self.files().agg(F.count("*"), F.count_if(was_counted)).first()
        )
        if 0 < n_counted == cached.n_files:
            n_urls = cached.n_urls + self._n_urls_added_after(cached.scan)
        else:
            n_urls = distinct_keys(self.urls()).count()
        filesystem.create_mark(
            self._spark, f"{self._tallies}/{latest_scan}_{n_files}_{n_urls}"
        )
        return n_urls

    def scan(self, folder: DataFolder | Archive) -> Scan:
        """Compare a folder's listing with the manifest, and read the new and changed raw files."""
        last_scan = self._files.latest_version()
        if last_scan is None:
            index, summaries = self._read(folder.read(RAW_FILES), 1)
            return Scan(1, index, summaries.withColumn("change", F.lit("new")), True)

        needs_read = F.col("change").isin("new", "changed")
        diff, metrics = materialize_with_metrics(
            self._compared(folder.listing(RAW_FILES)),
            "changes",
            n_due=F.count_if(needs_read),
            n_removed=F.count_if(F.col("change") == "removed"),
        )
        if not metrics["n_due"]:
            empty_index = self._index.read([], _INDEX_SCHEMA)
            return Scan(last_scan + 1, empty_index, diff, metrics["n_removed"] > 0)
        index, summaries = self._read(
            folder.read(RAW_FILES, diff.filter(needs_read)), last_scan + 1
        )
        summaries = summaries.join(diff.select("path", "change"), "path")
        return Scan(
            last_scan + 1,
            index,
            union_by_name(summaries, diff.filter(~needs_read)),
            True,
        )

    def commit(self, scan: Scan) -> None:
        """Mark a scan's files as processed. Call this last, after their URLs are persisted."""
        if scan.has_changes:
            self._files.upsert(scan.files.filter("change != 'unchanged'"), scan.number)

    def _urls_of(self, scan_ids: list[int]) -> DataFrame:
        index = self._index.read(scan_ids, _INDEX_SCHEMA)
        return indexed_urls(index.join(self.files(), ["path", "scan"], "left_semi"))

    def _n_urls_added_after(self, scan_id: int) -> int:
        scan_ids = self._index.ids()
        later_urls = materialize(
            distinct_keys(self._urls_of([n for n in scan_ids if n > scan_id])), "urls"
        )
        index = self._index.read([n for n in scan_ids if n <= scan_id], _INDEX_SCHEMA)
        earlier_urls = index.select("path", "scan", F.explode("urls").alias("job_url"))
        known_urls = prefilter_by_keys(earlier_urls, later_urls, ["job_url"]).join(
            self.files(), ["path", "scan"], "semi"
        )
        return later_urls.join(
            distinct_keys(known_urls), "job_url", "left_anti"
        ).count()

    def _read(self, files: DataFrame, scan_id: int) -> tuple[DataFrame, DataFrame]:
        index = self._index.write(url_index(files, RAW_FILES), scan_id).rows
        return index, summarize_files(index).withColumn(
            "scan", F.lit(scan_id).cast("long")
        )

    def _compared(self, listing: DataFrame) -> DataFrame:
        current_files = listing.select(
            "path", F.struct("modified_at", "size").alias("now")
        )
        change = (
            F.when(F.isnull("now"), "removed")
            .when(F.isnull("scan"), "new")
            .when(F.col("now") == F.struct("modified_at", "size"), "unchanged")
            .otherwise("changed")
        )
        latest_metadata = {
            name: F.coalesce(f"now.{name}", name) for name in ("modified_at", "size")
        }
        joined = self.files().join(current_files, "path", "full")
        return joined.withColumns({"change": change, **latest_metadata}).drop("now")
