"""Grouping, ranking and row numbering that avoid shuffling a large group into a single task.

Spark's sort is fast only when keys differ in their eight-byte prefix, and URLs share a common
prefix. Groups are therefore sorted by a hash of their key first, which does not affect grouping.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postsieve.operators.joins import join_on
from postsieve.scratch import materialize

Order = Sequence[Column | str]


def window_by(*keys: str) -> WindowSpec:
    """Return a window for groups known to be small, with a leading key hash for faster sorting."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by `keys` with a leading hash to speed up sort-based string or struct aggregates."""
    hashed = df.withColumn("_group_hash", F.xxhash64(*keys))
    return hashed.groupBy("_group_hash", *keys).agg(*aggregates).drop("_group_hash")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in `rank_col`. Null keys group together.

    Spark applies a small `row_number` limit both before and after the shuffle, so each task emits
    at most `n` rows per group. This optimisation does not apply to large limits, which fall back
    to distributed numbering with `number_rows`.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = number_rows(df, order_by, rank_col, within=keys)
        return ranked.filter(F.col(rank_col) <= n).withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    window = window_by(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Split `df` into sorted range partitions of roughly equal size.

    Adds `_slice`, the partition ID, and `_place`, which increments by one within a partition. The
    result is materialised because the range bounds are sampled and would change on recomputation.
    `order_by` must not have ties.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = ordered.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return materialize(indexed, "slices")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, globally or per `within` group.

    `order_by` must not have ties. Each range partition is numbered independently and offset by the
    row counts of the preceding partitions, so only those counts are shuffled to a single task.
    """
    partitioned = range_partition(df, [*within, *order_by])
    window = Window.partitionBy(*within).orderBy("_slice")
    offset = F.sum("_size").over(window) - F.col("_size") - F.col("_start") + 1
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_start"))
        .select(*within, "_slice", offset.alias("_shift"))
    )
    if not within:
        offsets = F.broadcast(offsets)  # One row per shuffle partition.
    joined = join_on(partitioned, offsets, [*within, "_slice"], "inner", null_safe=True)
    numbered = joined.withColumn(output_col, F.col("_place") + F.col("_shift"))
    return numbered.drop("_slice", "_place", "_shift")
