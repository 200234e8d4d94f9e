"""Impute a posting's job type from its title and description."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.dates import moment
from postsieve.functions.text import words
from postsieve.operators.cleaning import distinct_postings
from postsieve.operators.joins import salted_join
from postsieve.scratch import materialize

SMOOTHING = 0.01


@dataclass(frozen=True)
class JobTypeModel:
    """Naive Bayes classifier stored as two DataFrames to scale to any number of words and types.

    Attributes:
        weights: the log-likelihood weight of each observed (`word`, `type`) pair.
            A word's `share` values add up to one, so summing them gives a word count.
        types: each `type` with its log `prior` and the log-likelihood of a word unseen for it.
        commonest: the majority class, predicted for postings with no known words.
    """

    weights: DataFrame
    types: DataFrame
    commonest: str

    @classmethod
    def fit(cls, postings: DataFrame) -> "JobTypeModel | None":
        """Fit on the postings that have a job type; return None if there are none."""
        labelled = postings.filter(F.col("job_type").isNotNull())
        # Append one null token per posting so the same aggregation also counts postings per type.
        word = F.explode(F.array_append(_extract_tokens(), None)).alias("word")
        counts = (
            labelled.select(F.col("job_type").alias("type"), word)
            .groupBy("type", "word")
            .count()
        )
        counts = materialize(counts, "word-counts")
        class_counts = counts.filter("word IS NULL")
        word_counts = counts.filter("word IS NOT NULL")
        if (
            majority_class := class_counts.orderBy(F.desc("count"), "type").first()
        ) is None:
            return None

        smoothed_total = (
            F.sum("count") + SMOOTHING * word_counts.select("word").distinct().count()
        )
        costs = word_counts.groupBy("type").agg(
            F.log(SMOOTHING / smoothed_total).alias("word_cost")
        )
        types = costs.join(
            class_counts.select("type", F.log("count").alias("prior")), "type"
        )
        # Decimal sums are order-independent, which keeps predictions deterministic.
        weight = (
            F.log1p(F.col("count") / SMOOTHING).cast("decimal(8, 5)").alias("weight")
        )
        share = (1 / F.count("*").over(Window.partitionBy("word"))).alias("share")
        weights = materialize(
            word_counts.select("word", "type", weight, share), "weights"
        )
        return cls(weights, materialize(types, "types"), majority_class.type)

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add `predicted_type`, the most likely type among those sharing a word with the posting.

        `postings` must already be deduplicated.
        """
        salt_cols = ["posting_id"]
        tokens = postings.select(
            "posting_id", F.explode(_extract_tokens()).alias("word")
        )
        known_tokens = salted_join(
            tokens, self.weights, ["word"], "inner", spread_by=salt_cols
        )
        totals = known_tokens.groupBy("posting_id", "type").agg(
            F.sum("weight").alias("weight"), F.sum("share").alias("share")
        )
        scored = salted_join(totals, self.types, ["type"], "inner", spread_by=salt_cols)
        n_known = F.round(F.sum("share").over(Window.partitionBy("posting_id")))
        loss = -(F.col("prior") + F.col("weight") + n_known * F.col("word_cost"))
        best_type = F.min(F.struct("loss", "type"))["type"].alias("predicted_type")
        predictions = (
            scored.withColumn("loss", loss).groupBy("posting_id").agg(best_type)
        )
        with_predictions = postings.join(predictions, "posting_id", "left")
        return with_predictions.fillna({"predicted_type": self.commonest})


def predict_job_types(feed: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on labelled postings listed before the cutoff and predict job types for the rest."""
    is_training = F.col("job_type").isNotNull() & (
        F.col("listed_at") < moment(train_cutoff)
    )
    model = JobTypeModel.fit(distinct_postings(feed.filter(is_training)))
    if model is None:
        return feed.limit(0).withColumn("predicted_type", F.col("job_type"))
    return model.predict(distinct_postings(feed.filter(~is_training)))


def _extract_tokens() -> Column:
    title, description = (
        words(F.coalesce(name, F.lit(""))) for name in ("title", "description")
    )
    # Title words are separate features: "trainee" is a stronger signal there than in a description.
    title_tokens = F.transform(title, lambda word: F.concat(F.lit("title:"), word))
    return F.array_distinct(F.concat(title_tokens, description))
