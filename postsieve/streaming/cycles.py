"""Streaming jobs that filter incoming files or runs against the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postsieve import filesystem
from postsieve.errors import InputError
from postsieve.plans.cycle import backfill
from postsieve.plans.files import filter_files
from postsieve.scratch import materialize
from postsieve.sources.compacting_table import CompactingTable
from postsieve.sources.csv_folder import RAW_FILES, DataFolder, watch_raw_files
from postsieve.sources.store import Store
from postsieve.streaming.deliveries import MicroBatch, Schedule


def stream_unseen(files: DataFrame, store: Store, schedule: Schedule) -> StreamingQuery:
    """Write each unseen URL to `store.file_reports`, from the first raw file that contains it.

    The batch id is used as the run id, so the stream needs exclusive use of the store. Paths
    already in `store.file_log` are skipped.
    """
    return schedule.start(files, _make_file_handler(store, schedule))


def watch_folder(root: str, store: Store, schedule: Schedule) -> StreamingQuery:
    """Like `stream_unseen`, but watch a folder for raw files, including zero-byte files."""
    filter_batch = _make_file_handler(store, schedule)

    def process_batch(batch: MicroBatch) -> None:
        # Use the stream's own session, which packs many small files into each task.
        folder = DataFolder(batch.rows.sparkSession, root)
        empty_files = folder.listing(RAW_FILES).filter("size = 0")
        listing = materialize(batch.rows.unionByName(empty_files), "arrivals")
        filter_batch(MicroBatch(folder.read(RAW_FILES, listing), batch.number))

    return schedule.start(watch_raw_files(store.spark, root), process_batch)


def stream_runs(results: DataFrame, store: Store, schedule: Schedule) -> StreamingQuery:
    """Clean and report search results and update the ledger. A run must not span micro-batches."""
    store.ledger.require()
    return schedule.start(results, lambda batch: backfill(store, batch.rows))


def _make_file_handler(
    store: Store, schedule: Schedule
) -> Callable[[MicroBatch], None]:
    store.ledger.require()
    if store.ledger.run_ids() and not filesystem.child_names(
        store.spark, schedule.checkpoint
    ):
        raise InputError(f"a new stream would overwrite the runs in {store.root}")
    log = store.file_log
    processed_files = CompactingTable(
        log, f"{log.path}_compacted", "path string", ["path"]
    )

    def process_batch(batch: MicroBatch) -> None:
        filter_files(
            store, batch.missing_from(processed_files, batch.rows), run_id=batch.number
        )

    return process_batch
