"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration labels every node with whichever of itself and its neighbours has the lowest hash.
This shrinks any graph by a constant factor, so even a chain of millions of reposts converges in a
few iterations, each cheaper than the last. The algorithm stops when no edges remain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.frames import create_empty_df
from postsieve.operators.joins import salted_join
from postsieve.scratch import materialize


def build_star_edges(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build edges from each member `a` to its group's minimum `b`, avoiding all-pairs edges."""
    members = materialize(members.distinct(), "members")
    hubs = members.groupBy(*group_cols).agg(
        F.min("a").alias("b"), F.count("*").alias("size")
    )
    joined = salted_join(
        members, hubs.filter("size > 1"), group_cols, "inner", spread_by=["a"]
    )
    return joined.filter(F.col("a") != F.col("b")).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `label` of each `node`, given edges between numeric IDs `a` and `b`.

    Self-loops are ignored. Two nodes share a label if and only if they are connected. The label is
    the ID of a node in the component.
    """
    edges = materialize(_normalise_edges(edges), "edges")
    label_stack = []
    while not edges.isEmpty():
        labels = materialize(
            _choose_labels(edges, seed=len(label_stack)), "labels", like=edges
        )
        a_relabelled = _relabel(edges.withColumn("old_a", F.col("a")), "a", labels, "b")
        contracted = _normalise_edges(_relabel(a_relabelled, "b", labels, "old_a"))
        edges = materialize(contracted, "edges", like=edges)
        label_stack.append(labels)

    if not label_stack:
        return create_empty_df(edges.sparkSession, "node long, label long")
    labels = label_stack.pop()
    for prev_labels in reversed(label_stack):
        labels = materialize(
            _relabel(prev_labels, "label", labels, "node"), "labels", like=prev_labels
        )
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Choose labels by minimum hash, or by minimum ID in the first iteration (`seed` 0).

    Using the ID contracts a star centred on its minimum node in a single iteration.
    """
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("choice", endpoints)
    priority = F.xxhash64(F.lit(seed), "choice") if seed else F.col("choice")
    return candidates.groupBy("node").agg(F.min_by("choice", priority).alias("label"))


def _relabel(
    pairs: DataFrame, column: str, labels: DataFrame, salt_col: str
) -> DataFrame:
    """Replace node IDs in `column` with their labels, leaving unmatched IDs unchanged.

    `salt_col` distinguishes rows with the same node ID and is used to salt the join.
    """
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    joined = salted_join(pairs, lookup, [column], "left", spread_by=[salt_col])
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
