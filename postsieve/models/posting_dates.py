"""Estimate a posting's date from its listing time and job board."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.dates import moment
from postsieve.functions.text import folded
from postsieve.operators.cleaning import distinct_postings
from postsieve.operators.settings import look_up
from postsieve.scratch import materialize

HOURS_PER_DAY_PART = 3
# Time-of-day buckets with fewer examples than this fall back to the board's median delay.
MIN_EXAMPLES = 10


@dataclass(frozen=True)
class DelayModel:
    """Median delay in days from posting to listing, per board and time-of-day bucket.

    Time of day matters because jobs listed just after midnight were mostly posted the day before.
    Boards not seen in training fall back to the global median.
    """

    per_board: DataFrame
    overall: int

    @classmethod
    def fit(cls, postings: DataFrame) -> "DelayModel":
        """Fit on the postings with a non-null `date_posted`."""
        days = F.datediff(F.col("listed_at").cast("date"), "date_posted")
        delay = F.greatest(days, F.lit(0)).alias("delay")
        labelled = postings.filter(F.col("date_posted").isNotNull())
        counts = materialize(
            labelled.groupBy(_normalised_site(), _day_part(), delay).count(), "delays"
        )

        def median(condition: Column) -> Column:
            return F.percentile(
                F.when(condition, F.col("delay")), 0.5, F.col("count")
            ).cast("int")

        def estimate_delay(bucket: int) -> Column:
            in_bucket = F.col("_day_part") == bucket
            has_min_examples = F.sum(F.when(in_bucket, F.col("count"))) >= MIN_EXAMPLES
            return F.when(has_min_examples, median(in_bucket)).otherwise(
                median(F.lit(True))
            )

        delays = F.array(*map(estimate_delay, range(24 // HOURS_PER_DAY_PART))).alias(
            "_delays"
        )
        global_median = counts.agg(median(F.lit(True))).first()[0] or 0
        return cls(counts.groupBy("_board").agg(delays), global_median)

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add `estimated_date`, which is never later than the listing date."""
        with_board = postings.select("*", _normalised_site())
        with_delays = look_up(
            with_board, self.per_board, "_board", "left", spread_by=["posting_id"]
        )
        delay = F.coalesce(F.get("_delays", _day_part()), F.lit(self.overall))
        estimate = F.date_sub(F.col("listed_at").cast("date"), delay)
        return with_delays.withColumn("estimated_date", estimate).drop(
            "_board", "_delays"
        )


def estimate_dates(feed: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on dated postings listed before the cutoff and estimate dates for the rest."""
    is_training = F.col("date_posted").isNotNull() & (
        F.col("listed_at") < moment(train_cutoff)
    )
    model = DelayModel.fit(distinct_postings(feed.filter(is_training)))
    return model.predict(distinct_postings(feed.filter(~is_training)))


def _normalised_site() -> Column:
    return folded("site").alias("_board")


def _day_part() -> Column:
    return (F.hour("listed_at") / HOURS_PER_DAY_PART).cast("int").alias("_day_part")
