"""Record every URL from a feed in the ledger, with the date it was first listed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.novelty import distinct_keys, keep_first_occurrences
from postsieve.scratch import materialize_with_metrics, scratch_folder, scratch_scope
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.store import Store, as_only_writer


@as_only_writer
def remember_feed(store: Store, feed: DataFrame) -> None:
    """Append unseen URLs to the ledger by listing date, including those of undated postings.

    Each day is a run, identified by days since the Unix epoch, and is written as one ledger part.
    The ledger compacts automatically. The feed is read once. Reprocessing a day adds only new URLs.

    One ledger lookup covers all days, since an unseen URL is new only on its first listing date.
    """
    epoch_day = F.unix_date(F.col("listed_at").cast("date")).cast("long")
    urls = distinct_keys(feed.withColumn("run_id", epoch_day), ["run_id", "job_url"])
    with scratch_scope():
        urls, metrics = materialize_with_metrics(
            urls, "urls", days=F.collect_set("run_id")
        )
        new_urls = keep_first_occurrences(store.ledger.unseen(urls)).hint(
            "rebalance", "run_id"
        )
        staging_table = BatchTable(
            store.spark, scratch_folder(store.spark, "deliveries")
        )
        for run_id in staging_table.write_all(new_urls, list(metrics["days"])).ids:
            with scratch_scope():
                store.ledger.record(staging_table.read([run_id], urls.schema), [run_id])


def read_first_seen_days(store: Store) -> DataFrame:
    """Return each `job_url` in a feed ledger with its `first_day`, null for pre-existing URLs."""
    first_day = F.date_from_unix_date(F.col("first_run_id").cast("int"))
    return store.ledger.entries().select("job_url", first_day.alias("first_day"))
