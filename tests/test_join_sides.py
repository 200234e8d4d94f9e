"""Test that exploded rows, which Spark underestimates, are never broadcast via the driver."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.joins import prefilter_by_keys, salted_join
from postsieve.session import configured


def max_broadcast_rows(collected_df: DataFrame) -> int:
    """Return the row count of the largest broadcast in an already collected DataFrame's plan."""
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    n_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "BroadcastExchange":
            n_rows = max(n_rows, node.metrics().apply("numOutputRows").value())
        nodes += map(node.children().apply, range(node.children().size()))
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return n_rows


@pytest.mark.parametrize("threshold", ["1k", "10m"])
def test_exploded_rows_are_not_broadcast_regardless_of_threshold(spark, threshold):
    exploded_df = spark.range(5).withColumn(
        "key", F.expr("explode(sequence(0L, 999L))")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup_df = spark.range(1000).toDF("key")
        joined_df = salted_join(
            exploded_df, lookup_df, ["key"], "inner", spread_by=["id"]
        )
        assert len(joined_df.collect()) == 5000
    assert max_broadcast_rows(joined_df) <= 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_can_be_disabled_for_exploded_lookup(spark, how):
    df = spark.range(3).toDF("key")
    lookup_df = spark.range(5).withColumn("key", F.expr("explode(sequence(0L, 999L))"))
    joined_df = salted_join(
        df, lookup_df, ["key"], how, spread_by=["key"], may_broadcast=False
    )
    assert sorted(joined_df.collect()) == [
        (key, n) for key in range(3) for n in range(5)
    ]
    assert max_broadcast_rows(joined_df) == 0


def test_prefilter_does_not_broadcast_every_exploded_key(spark, as_if_large):
    keys_df = spark.range(200).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    filtered_df = prefilter_by_keys(
        spark.range(0, 400_000, 100).toDF("key"), keys_df, ["key"]
    )
    retained_keys = {key for (key,) in filtered_df.collect()}
    assert retained_keys >= set(range(0, 200_000, 100)) and len(retained_keys) < 2050
    assert max_broadcast_rows(filtered_df) < 5000
