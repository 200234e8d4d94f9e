"""Run the full cycle for multiple users at once, tracking seen URLs per user."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.frames import create_empty_df
from postsieve.functions.dates import moment
from postsieve.operators.saved_searches import collect_saved
from postsieve.plans.cycle import ReportResult, emit_new
from postsieve.session import use_small_tasks
from postsieve.sources.store import Store, as_only_writer

USER_KEY_SCHEMA = "spec_id long, job_url string"

_EPOCH = datetime(1970, 1, 1)


def open_user_store(spark: SparkSession, root: str) -> Store:
    """Open a store whose ledger is keyed by spec and URL. New users start with no entries."""
    store = Store(spark, root, USER_KEY_SCHEMA)
    if not store.ledger.exists():
        store.ledger.absorb(create_empty_df(spark, USER_KEY_SCHEMA))
    return store


@as_only_writer
def run_saved_searches(
    store: Store, feed: DataFrame, specs: DataFrame, run_times: Sequence[datetime]
) -> ReportResult:
    """Run every spec at each of `run_times`, reporting only URLs that each user has not seen.

    The run ID is the run time in Unix epoch seconds, so reusing a time replays that run.
    """
    run_id = (F.col("as_of") - moment(_EPOCH)).cast("long")
    batches = collect_saved(feed, specs, run_times).withColumn("run_id", run_id)
    run_ids = sorted(
        {(run_time - _EPOCH) // timedelta(seconds=1) for run_time in run_times}
    )
    with use_small_tasks(store.spark):  # The same postings fan out to many users.
        return emit_new(store, store.write_raw_batch(batches, run_ids))
