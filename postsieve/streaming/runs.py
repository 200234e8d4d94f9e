"""Tables maintained from streaming search results: run health and posting-to-run matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.columns import SEARCH_COLUMNS
from postsieve.functions.dates import WEEKLY_HOURS, hours_before, minutes_between
from postsieve.operators.joins import salted_join
from postsieve.operators.settings import look_up
from postsieve.operators.unions import sum_by_key, union_by_name
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.keyed_table import KeyedTable
from postsieve.streaming.deliveries import MicroBatch, Schedule, micro_batch_table


class RunHealth:
    """Counts of rows, undated rows and failed searches per run, with a derived health status."""

    SCHEMA = "run_id long, n_rows long, n_undated long, n_failed long, status string"

    def __init__(self, spark: SparkSession, root: str):
        failure_schema = "run_id long, search_title string, search_location string"
        key_columns = ["run_id", *SEARCH_COLUMNS]
        self._failures = micro_batch_table(
            spark, f"{root}/failures", failure_schema, key_columns
        )
        self._health = KeyedTable(spark, f"{root}/health", ["run_id"])

    def follow(
        self, results: DataFrame, errors: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start updating run health from result and error streams. Rows may arrive in any order."""
        failure_key = self._failures.key
        n_undated = F.col("date_posted").isNull().cast("int").alias("n_undated")
        events = union_by_name(
            results.select("run_id", F.lit(1).alias("n_rows"), n_undated),
            errors.select(*failure_key),
        )
        status = (
            F.when(F.col("n_rows") == 0, "no_results")
            .when(F.col("n_undated") == F.col("n_rows"), "all_undated")
            .when(F.col("n_failed") > 0, "some_failed")
            .otherwise("ok")
        )

        def process_batch(batch: MicroBatch) -> None:
            failures = batch.rows.select(*failure_key).dropna()
            new_failures = batch.append_missing(self._failures, failures)
            counts = sum_by_key(
                ["run_id"],
                self._health.read(self.SCHEMA, before=batch.number).drop("status"),
                batch.rows.select("run_id", "n_rows", "n_undated"),
                new_failures.select("run_id", F.lit(1).alias("n_failed")),
            )
            self._health.replace(counts.withColumn("status", status), batch.number)

        return schedule.start(events, process_batch)

    def read(self) -> DataFrame:
        """Return the current status of every run."""
        return self._health.read(self.SCHEMA)


class PostingPickups:
    """Pairs each posting with every run that returned its URL within a week of its listing.

    Either side may arrive first or arbitrarily late, so both are persisted in tables. Spark's native
    stream-stream join would keep all rows of a sponsored URL (a hot key) in one state partition.
    """

    SCHEMA = "posting_id long, run_id long, job_url string, delay_minutes long"

    def __init__(self, spark: SparkSession, root: str):
        posting_schema = "posting_id long, job_url string, listed_at timestamp_ntz"
        result_schema = "run_id long, job_url string, started_at timestamp_ntz"
        self._postings = micro_batch_table(
            spark, f"{root}/postings", posting_schema, ["posting_id"]
        )
        self._sightings = micro_batch_table(
            spark, f"{root}/sightings", result_schema, ["job_url", "run_id"]
        )
        self._pickups = BatchTable(spark, f"{root}/pickups", "delivery")

    def follow(
        self, feed: DataFrame, results: DataFrame, runs: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start joining a feed stream with a stream of results. `runs` is a static table."""
        events = union_by_name(
            feed.select("job_url", "posting_id", "listed_at"),
            results.select("job_url", "run_id"),
        ).filter(F.col("job_url").isNotNull())

        def process_batch(batch: MicroBatch) -> None:
            batch_postings = batch.rows.select(
                "posting_id", "job_url", "listed_at"
            ).dropna()
            batch_results = batch.rows.select("run_id", "job_url").dropna()
            run_starts = runs.select("run_id", "started_at")
            enriched_results = look_up(
                batch_results.distinct(),
                run_starts,
                "run_id",
                "inner",
                spread_by=["job_url"],
            )
            new_postings = batch.append_missing(self._postings, batch_postings)
            new_results = batch.append_missing(self._sightings, enriched_results)

            # Each pair is emitted once, in the micro-batch where its later side arrives.
            old_postings = batch.stored_before(self._postings, "job_url")
            old_results = batch.stored_before(self._sightings, "job_url")
            pairs = union_by_name(
                self._pair(new_postings, union_by_name(old_results, new_results)),
                self._pair(old_postings, new_results),
            )
            self._pickups.write(pairs, batch.number)

        return schedule.start(events, process_batch)

    def read(self) -> DataFrame:
        """Return all posting-run pairs matched so far."""
        return self._pickups.read(schema=self.SCHEMA).drop("delivery")

    @staticmethod
    def _pair(postings: DataFrame, results: DataFrame) -> DataFrame:
        listed_at = F.col("listed_at")
        started_at = F.col("started_at")
        delay = minutes_between(listed_at, started_at).alias("delay_minutes")
        return (
            salted_join(
                postings, results, ["job_url"], "inner", spread_by=["posting_id"]
            )
            .filter(
                listed_at.between(hours_before(started_at, WEEKLY_HOURS), started_at)
            )
            .select("posting_id", "run_id", "job_url", delay)
        )
