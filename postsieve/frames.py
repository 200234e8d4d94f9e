"""Helpers for creating small DataFrames from Python values and estimating DataFrame size."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty."""
    row = F.lit(None).cast(
        f"struct<{schema}>" if isinstance(schema, str) else schema.toNullable()
    )
    return spark.range(0).select(row.alias("row")).select("row.*").limit(0)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate from `explain("cost")`. It uses file sizes and runs no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is zero or within `spark.sql.autoBroadcastJoinThreshold`."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= max(conf.autoBroadcastJoinThreshold(), 0)
