"""Shared streaming utilities: a file source, query startup and deduplicated appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsieve.operators.joins import join_on, prefilter_by_keys
from postsieve.operators.unions import union_by_name
from postsieve.scratch import scratch_scope
from postsieve.session import configured
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.compacting_table import CompactingTable
from postsieve.sources.csv_folder import WATCH_OPTIONS
from postsieve.sources.keyed_table import KeyedTable

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class MicroBatch:
    """The rows and batch id (`number`) of one micro-batch."""

    rows: DataFrame
    number: int

    def stored_before(self, table: CompactingTable, join_key: str) -> DataFrame:
        """Return earlier batches' rows. Those whose `join_key` is not in this batch may be pruned."""
        return prefilter_by_keys(
            union_by_name(*table.sections(before=self.number)), self.rows, [join_key]
        )

    def missing_from(self, table: CompactingTable, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key was not written by an earlier micro-batch.

        The first key column must be present in this micro-batch. Earlier micro-batches are never
        replayed, so this also compacts their parts when due.
        """
        table.compact_if_due(before=self.number)
        for section in table.sections(before=self.number, near=df):
            existing_keys = prefilter_by_keys(
                section.select(*table.key), self.rows, table.key[:1]
            )
            df = join_on(df, existing_keys, table.key, "left_anti")
        return df

    def append_missing(self, table: CompactingTable, df: DataFrame) -> DataFrame:
        """Append and return the distinct rows that are missing. Rows with one key must be equal."""
        return table.parts.write(
            self.missing_from(table, df.distinct()), self.number
        ).rows


def micro_batch_table(
    spark: SparkSession, path: str, schema: str, key_columns: Sequence[str]
) -> CompactingTable:
    """Return a compacting table that each micro-batch of a stream appends to."""
    parts = BatchTable(spark, path, "delivery", is_disposable=True)
    return CompactingTable(parts, f"{path}_compacted", schema, key_columns)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: a folder on shared storage, reserved for this stream while its output exists.
        every: a trigger interval such as `1 minute`. If None, the stream processes the available
            data and stops.
        state_partitions: the number of state store partitions for an aggregation, fixed for the
            lifetime of the checkpoint. If None, `spark.sql.shuffle.partitions` applies.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch to `handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(MicroBatch(batch_df, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def upsert_into(self, table: KeyedTable, aggregated: DataFrame) -> StreamingQuery:
        """Start a query that upserts the updated groups of a streaming aggregation into `table`."""

        def upsert_batch(batch: MicroBatch) -> None:
            table.upsert(batch.rows, batch.number)

        # State is never evicted, so keep it on disk in RocksDB. A query copies the config at startup.
        options = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with configured(aggregated.sparkSession, options):
            return self.start(aggregated, upsert_batch, "update")


def watch_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet files arriving in a folder or its subfolders as a stream."""
    return spark.readStream.load(folder, "parquet", schema, **WATCH_OPTIONS)
