"""A feed partitioned by posting date, so each run reads only the partitions it needs."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.columns import FEED_SCHEMA
from postsieve.filesystem import literally
from postsieve.frames import create_empty_df
from postsieve.operators.cleaning import distinct_postings
from postsieve.operators.search import filter_recent
from postsieve.sources.lease import Lease

_PARTITION_PREFIX = "date_posted="
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyFeed:
    """A Parquet table under `path/date_posted=<day>`, with a further folder for undated postings.

    Any reader can open it as a whole. A run's cost depends on its own days and on the undated
    postings, which every run sees, and not on how long the feed has been kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def days(self) -> set[date | None]:
        """Return the partition dates, with None for undated postings."""
        names = filesystem.child_names(self.spark, self.path)
        days = (
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day) for day in days
        }

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read postings for the given days (all by default) without listing other partitions."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        if not selected_days:
            return create_empty_df(self.spark, FEED_SCHEMA)
        partition_paths = sorted(
            literally(f"{self.path}/{_PARTITION_PREFIX}{day or _NULL_PARTITION}")
            for day in selected_days
        )
        df = self.spark.read.load(
            partition_paths, "parquet", basePath=self.path, mergeSchema=True
        )
        return df.withColumn("date_posted", F.col("date_posted").cast("date"))

    def recent(self, as_of: datetime, hours: int) -> DataFrame:
        """Apply `filter_recent` to the feed, reading only the relevant partitions."""
        start_date = (as_of - timedelta(hours=hours)).date()
        days = (
            start_date + timedelta(days=n)
            for n in range((as_of.date() - start_date).days + 1)
        )
        return filter_recent(self.read([None, *days]), as_of, hours)

    def add(self, postings: DataFrame) -> None:
        """Append new postings, including late-arriving ones, to their date partitions.

        Rows are deduplicated, so it is safe to retry after a partial failure.
        Rebalancing by date splits skewed partitions and writes small ones as a single file.
        """
        with Lease(self.spark, self.path).held():
            days = [
                day for (day,) in postings.select("date_posted").distinct().collect()
            ]
            existing_ids = self.read(days).select("posting_id")
            new_postings = distinct_postings(postings).join(
                existing_ids, "posting_id", "left_anti"
            )
            rebalanced_df = new_postings.hint("rebalance", "date_posted")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "date_posted", "site", "posting_id"
            )
            sorted_df.write.parquet(self.path, "append", partitionBy="date_posted")
