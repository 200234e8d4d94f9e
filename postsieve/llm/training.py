"""Bounded sampling and linear classifier training on soft labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.scratch import materialize

ROWS_PER_TASK = 100_000

_HASH_BUCKETS = 1 << 52


def bounded_sample(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of `limit` rows, or all rows if there are fewer.

    A prefilter keeps about twice the limit, regardless of the row and partition counts.
    """
    bucket = F.pmod(row_hash, F.lit(_HASH_BUCKETS))
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return materialize(
        df.filter(bucket < fraction * _HASH_BUCKETS).orderBy(bucket).limit(limit),
        "sample",
    )


def fit_soft_labels(
    examples: DataFrame, penalty: float = 0.1
) -> LogisticRegressionModel:
    """Fit logistic regression on a non-empty DataFrame of `features`, `posterior` and `weight`.

    Each row contributes to both classes, weighted by class probability. `penalty` is the precision
    of a Gaussian prior on each coefficient, so rare features are not regularized more heavily in a
    larger corpus.
    """
    examples = materialize(
        examples.select("features", "posterior", "weight"), "examples"
    )
    n_rows, total_weight = examples.agg(F.count("*"), F.sum("weight")).first()
    posterior = F.least(F.greatest("posterior", F.lit(1e-3)), F.lit(1 - 1e-3))
    class_probability = F.when(F.col("label") == 1, posterior).otherwise(1 - posterior)
    weighted_examples = (
        examples.coalesce(1 + n_rows // ROWS_PER_TASK)
        .withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
        .withColumn("weight", F.col("weight") * class_probability)
    )
    return LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=60,
    ).fit(weighted_examples)
