"""Mine (anchor, positive, hard negative) triplets from labelled embeddings.

A useful negative scores high enough to be confused with a positive, but not so high that it is
likely a mislabelled positive. Each positive therefore defines a score window for its own
negatives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.kernels.multi_index import NO_LIMIT
from postsieve.llm.vector_index import VectorIndex
from postsieve.scratch import materialize


@dataclass(frozen=True)
class MiningRule:
    """Triplet limits per anchor, and the score window as percentages of the positive's score."""

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("ask for at least one positive and one negative")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("a window must lie between 0 and 100 percent")


def mine_hard_negatives(
    index: VectorIndex, is_anchor: Column, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Mine hard-negative triplets for each anchor using exact search.

    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    `is_anchor` filters index rows by `vec_id` or `label`. A row's score is its inner product with
    the anchor. Rows are ranked by descending score, with ties broken by the smaller id. Positives
    are the top rows with the anchor's label, excluding the anchor itself. Each positive's negatives
    are the top rows with a different label within its score window, ranked from 1.

    Fewer positives or negatives are returned if too few exist. An anchor with a unique label or a
    positive with a score below zero produces no rows, as does an empty index. See `build_index` for
    the handling of nulls, duplicate ids and mismatched vector lengths; it ignores other columns.
    """
    anchors = index.rows.filter(is_anchor)
    unbounded_window = {"lows": F.lit([-NO_LIMIT + 1]), "highs": F.lit([NO_LIMIT])}
    matches = index.search(
        anchors.withColumns(unbounded_window), rule.n_positives, same_label=True
    )
    positives = matches.select(
        "query_id",
        (F.col("rank") - 1).alias("window"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    positives = materialize(positives, "positives")

    one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
    low = F.ceil(one_percent * rule.min_percent)
    high = F.floor(one_percent * rule.max_percent)
    window = F.struct(
        "window", low.cast("long").alias("low"), high.cast("long").alias("high")
    )
    windows = positives.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    score_bounds = {"lows": F.col("windows.low"), "highs": F.col("windows.high")}
    queries = anchors.join(windows, "vec_id").withColumns(score_bounds)
    negatives = index.search(queries, rule.n_negatives, same_label=False)
    return negatives.join(positives, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
