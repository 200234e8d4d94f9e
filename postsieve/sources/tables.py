"""A folder of input tables, each stored as `NAME.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postsieve.columns import FILES_SCHEMA
from postsieve.operators.search import SearchSpec


class Tables:
    """The input tables of one installation.

    Posting tables use schema inference so that unknown columns pass through. The others have an
    explicit schema, which avoids a Spark job to infer it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def results(self) -> DataFrame:
        """Raw job board results for each search of each run, before cleaning."""
        return self._read("search_results")

    @cached_property
    def feed(self) -> DataFrame:
        """Job board postings, including updates, late-arriving rows and duplicates."""
        return self._read("board_postings")

    @cached_property
    def partner_feed(self) -> DataFrame:
        """Partner board postings, with partner-specific wording and URLs."""
        return self._read("partner_postings")

    @cached_property
    def seen(self) -> DataFrame:
        """The ledger before the first run. It may contain nulls and duplicates."""
        return self._read("seen_jobs", "job_url string")

    @cached_property
    def files(self) -> DataFrame:
        """The data folder before the first run, one row per file."""
        return self._read("csv_files", FILES_SCHEMA)

    @cached_property
    def runs(self) -> DataFrame:
        """The start time and lookback window of each run."""
        return self._read(
            "scrape_runs", "run_id long, started_at timestamp_ntz, hours_old int"
        )

    @cached_property
    def errors(self) -> DataFrame:
        """The searches that failed in each run."""
        schema = (
            "run_id long, search_title string, search_location string, message string"
        )
        return self._read("search_errors", schema)

    @cached_property
    def titles(self) -> DataFrame:
        """The configured titles."""
        return self._read("search_titles", "title_pos long, search_title string")

    @cached_property
    def locations(self) -> DataFrame:
        """The configured locations."""
        return self._read(
            "search_locations", "location_pos long, search_location string"
        )

    @cached_property
    def sites(self) -> DataFrame:
        """The configured job boards."""
        return self._read("search_sites", "site_pos long, site string")

    @cached_property
    def spec(self) -> SearchSpec:
        """The configured searches."""
        return SearchSpec(self.titles, self.locations, self.sites)

    @cached_property
    def saved_searches(self) -> DataFrame:
        """The search settings of additional users, one row per user."""
        array_fields = (
            "titles array<string>, locations array<string>, sites array<string>"
        )
        return self._read(
            "saved_searches",
            f"spec_id long, {array_fields}, results_per_search int, hours_old int",
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)
