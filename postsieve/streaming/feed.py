"""Tables maintained from the live feed: alerts, the state of each URL, and daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.columns import SEARCH_COLUMNS, TRACKED_COLUMNS
from postsieve.operators.cleaning import drop_undated
from postsieve.operators.joins import join_on, prefilter_by_keys
from postsieve.operators.novelty import distinct_keys, unseen
from postsieve.operators.search import SearchSpec, filter_sites, search_match
from postsieve.operators.unions import sum_by_key, union_by_name
from postsieve.scratch import materialize
from postsieve.sources.keyed_table import KeyedTable
from postsieve.streaming.deliveries import MicroBatch, Schedule, micro_batch_table


class SearchAlerts:
    """One alert per unseen, dated URL and matching search, emitted on the first match."""

    KEY = ("job_url", *SEARCH_COLUMNS)
    SCHEMA = "job_url string, search_title string, search_location string"

    def __init__(self, spark: SparkSession, root: str):
        self._alerts = micro_batch_table(spark, f"{root}/alerts", self.SCHEMA, self.KEY)

    def follow(
        self, feed: DataFrame, spec: SearchSpec, ledger: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start appending alerts from a feed stream, with no result limit or lookback window."""
        postings = feed.select(
            "posting_id", "site", "job_url", "title", "location", "date_posted"
        )

        def process_batch(batch: MicroBatch) -> None:
            matched = search_match(
                filter_sites(batch.rows, spec.sites), spec.without_repeats()
            )
            hits = materialize(matched.select("posting_id", *self.KEY), "hits")
            alerts = unseen(
                hits,
                prefilter_by_keys(ledger, hits, ["job_url"]),
                spread_by=["posting_id"],
            )
            batch.append_missing(self._alerts, alerts.select(*self.KEY))

        return schedule.start(
            drop_undated(postings).filter(F.col("job_url").isNotNull()), process_batch
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return union_by_name(*self._alerts.sections())


class PostingStates:
    """The first and last listing time of each URL, with the details of its latest row."""

    DETAILS = ("posting_id", "site", *TRACKED_COLUMNS)
    SCHEMA = (
        "job_url string, first_listed_at timestamp_ntz, last_listed_at timestamp_ntz, "
        "posting_id long, site string, title string, company string, location string, "
        "job_type string, date_posted date"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._states = KeyedTable(spark, f"{root}/states", ["job_url"])

    def follow(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start upserting from a feed stream. Out-of-order rows never overwrite newer details.

        Rows are merged in Spark's state store, so a micro-batch updates only the URLs it contains.
        """
        latest = F.max(
            F.struct(F.col("listed_at").alias("last_listed_at"), *self.DETAILS)
        )
        states = (
            feed.filter(F.col("job_url").isNotNull())
            .groupBy("job_url")
            .agg(F.min("listed_at").alias("first_listed_at"), latest.alias("latest"))
            .select("job_url", "first_listed_at", "latest.*")
        )
        return schedule.upsert_into(self._states, states)

    def read(self) -> DataFrame:
        """Return the current state of every URL."""
        return self._states.read(self.SCHEMA)


class DailySiteCounts:
    """Total, undated and unseen counts of distinct postings per listing day and job board."""

    KEY = ("listed_day", "site")
    SCHEMA = (
        "listed_day date, site string, n_postings long, n_undated long, n_unseen long"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._counted = micro_batch_table(
            spark, f"{root}/counted", "posting_id long", ["posting_id"]
        )
        self._counts = KeyedTable(spark, f"{root}/counts", self.KEY)

    def follow(
        self, feed: DataFrame, ledger: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start counting each feed posting once, under its listing day, even if it arrives late."""
        postings = feed.select(
            "posting_id",
            F.col("listed_at").cast("date").alias("listed_day"),
            "site",
            "job_url",
            F.col("date_posted").isNull().alias("undated"),
        )

        def process_batch(batch: MicroBatch) -> None:
            new_postings = batch.append_missing(self._counted, batch.rows)
            previous_totals = self._counts.read(self.SCHEMA, before=batch.number)
            totals = sum_by_key(
                self.KEY, previous_totals, self._per_url(new_postings, ledger)
            )
            self._counts.replace(totals, batch.number)

        return schedule.start(postings, process_batch)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read(self.SCHEMA)

    def _per_url(self, postings: DataFrame, ledger: DataFrame) -> DataFrame:
        """Pre-aggregate counts to one row per URL, day and job board, then join to the ledger."""
        counts = postings.groupBy(*self.KEY, "job_url").agg(
            F.count("*").alias("n_postings"), F.count_if("undated").alias("n_undated")
        )
        seen_urls = distinct_keys(prefilter_by_keys(ledger, postings, ["job_url"]))
        return (
            join_on(
                counts, seen_urls.withColumn("n_unseen", F.lit(0)), ["job_url"], "left"
            )
            .withColumn("n_unseen", F.coalesce("n_unseen", "n_postings"))
            .drop("job_url")
        )
