"""Recover postings missed during outages by retrying failed searches against the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.search import RESULTS_PER_SEARCH, collect_retries
from postsieve.plans.cycle import ReportResult, emit_new
from postsieve.sources.store import Store, as_only_writer


@as_only_writer
def retry_searches(
    store: Store,
    feed: DataFrame,
    sites: DataFrame,
    errors: DataFrame,
    runs: DataFrame,
    run_id: int,
    results_per_search: int = RESULTS_PER_SEARCH,
) -> ReportResult:
    """Retry all `errors`, store the batch as `run_id`, report new postings and update the ledger.

    Each row includes its `failed_run_id` and search columns. The call is idempotent.
    """
    store.ledger.require()
    batch = collect_retries(feed, sites, errors, runs, results_per_search)
    id_columns = {
        "failed_run_id": F.col("run_id"),
        "run_id": F.lit(run_id).cast("long"),
    }
    return emit_new(
        store, store.write_raw_batch(batch.withColumns(id_columns), [run_id])
    )
