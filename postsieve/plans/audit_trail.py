"""Store audit data that batches and the URL ledger omit: removed rows and posting change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.cleaning import removed_rows
from postsieve.operators.history import posting_versions
from postsieve.plans.cycle import count_rows_per_run
from postsieve.sources.batch_table import WriteResult
from postsieve.sources.store import Store, as_only_writer


@as_only_writer
def quarantine_removed(store: Store, results: DataFrame) -> WriteResult:
    """Quarantine the full rows that cleaning removes from each run, with their removal reasons."""
    row_counts = count_rows_per_run(results)
    max_run_rows = max(row_counts.values(), default=0)
    return store.quarantine.write_all(
        removed_rows(results), list(row_counts), [F.col("seq")], max_run_rows
    )


@as_only_writer
def store_versions(store: Store, feed: DataFrame) -> WriteResult:
    """Store the change history of the feed's postings, superseding earlier histories."""
    return store.versions.write_next(posting_versions(feed))
