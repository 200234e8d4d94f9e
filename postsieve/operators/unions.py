"""Combine tables with a union and a single aggregation instead of outer joins.

Partial aggregation runs before the shuffle, so heavily repeated keys do not cause skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each non-key column by key across all DataFrames, using 0 where there are no values."""
    unioned = union_by_name(*dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols]
    return unioned.groupBy(*keys).agg(*sum_exprs)


def url_membership(**sources: DataFrame) -> DataFrame:
    """Return one row per `job_url`, with a boolean membership column named after each source."""
    flagged_dfs = [
        df.select("job_url", *(F.lit(name == source).alias(name) for name in sources))
        for source, df in sources.items()
    ]
    url_flags = union_by_name(*flagged_dfs).filter(F.col("job_url").isNotNull())
    return url_flags.groupBy("job_url").agg(
        *(F.bool_or(name).alias(name) for name in sources)
    )
