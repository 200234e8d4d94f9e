"""The `seen` job: merge all previously seen URLs into the stored ledger.

Rebuilds are incremental. The ledger keeps a manifest of ingested raw files, so the cost scales with
the new or modified files rather than the full history.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.frames import create_small_df
from postsieve.operators.cleaning import union_results
from postsieve.operators.novelty import keep_first_occurrences
from postsieve.operators.unions import sum_by_key
from postsieve.reports.files import build_breakdown_rows
from postsieve.scratch import materialize
from postsieve.session import meanwhile
from postsieve.sources.batch_table import WriteResult
from postsieve.sources.csv_folder import Archive, DataFolder
from postsieve.sources.csv_records import indexed_urls, get_rejected_files
from postsieve.sources.ledger_file import LedgerFile
from postsieve.sources.manifest import Scan
from postsieve.sources.store import Store, as_only_writer

log = logging.getLogger(__name__)

_RUN_URLS_SCHEMA = "job_url string, run_id long"


@dataclass(frozen=True)
class History:
    """Sources of previously seen URLs outside the store. Both are optional.

    Attributes:
        files: a data folder, or a DataFrame of its files. Only raw files are used.
        ledger: a prior ledger, either a file (read only when modified) or a DataFrame
            with a `job_url` column.
    """

    files: DataFolder | DataFrame | None = None
    ledger: LedgerFile | DataFrame | None = None


NO_HISTORY = History()


@dataclass(frozen=True)
class SyncResult:
    """A sync's file scan and the ledger part it wrote. `added` is None if no write was needed."""

    scan: Scan
    added: WriteResult | None

    def per_file(self) -> DataFrame:
        """Return the scanned files with `n_added`, attributing each added URL to its minimum path.

        Call this before the ledger changes again, since compaction may remove the added part.
        """
        url_paths = (
            indexed_urls(self.scan.index)
            .groupBy("job_url")
            .agg(F.min("path").alias("path"))
        )
        if self.added:
            url_paths = url_paths.join(self.added.rows, "job_url", "left_semi")
        files = self.scan.files
        counts = sum_by_key(
            ["path"], files.select("path"), url_paths.selectExpr("path", "1 AS n_added")
        )
        return materialize(files.join(counts, "path").drop("scan"), "changes")


@dataclass(frozen=True)
class RebuildResult:
    """The result of a rebuild: rejected files and URL counts per source."""

    rejects: DataFrame
    breakdown: DataFrame


@as_only_writer
def sync_raw_files(
    store: Store, files: DataFolder | DataFrame, prior_urls: DataFrame | None = None
) -> SyncResult:
    """Add URLs from valid new or modified raw files, plus any `prior_urls`, to the ledger.

    Unchanged files are not read, and URLs from deleted files are retained. Invalid files are
    skipped entirely and listed in `store.rejects`. The manifest is committed last, so the same
    files are reprocessed after an interrupted sync. If nothing has changed, nothing is written.
    """
    ledger = store.ledger
    scan = ledger.manifest.scan(
        Archive(files) if isinstance(files, DataFrame) else files
    )
    if not scan.has_changes:
        return SyncResult(
            scan, None if prior_urls is None else ledger.absorb(prior_urls)
        )
    part_id = ledger.next_part()

    def write_rejects() -> None:
        if n_skipped := store.rejects.write(
            get_rejected_files(scan.files), part_id
        ).n_rows:
            log.warning(
                "skipped %d files, see %s", n_skipped, store.rejects.folder(part_id)
            )

    with meanwhile(store.spark, write_rejects):
        added = ledger.absorb(union_results([indexed_urls(scan.index), prior_urls]))
        ledger.manifest.commit(scan)
    log.info("added %d URLs to the ledger", added.n_rows)
    return SyncResult(scan, added)


@as_only_writer
def absorb_history(store: Store, history: History = NO_HISTORY) -> None:
    """Ingest URLs from the valid raw files and the prior ledger, and record rejected files.

    Creates an empty ledger if there is no history. Also recovers runs that have a stored report
    but were never recorded in the ledger. Stored batches that were never reported are ignored, so
    their postings can still be reported later.
    """
    source = history.ledger
    urls_context = (
        source.absorbing(store.ledger)
        if isinstance(source, LedgerFile)
        else nullcontext(source)
    )
    with urls_context as urls:
        prior_urls = _recover_prior_state(store, urls)
        if history.files is not None:
            sync_raw_files(store, history.files, prior_urls)
        elif prior_urls is not None:
            store.ledger.absorb(prior_urls)


@as_only_writer
def rebuild_ledger(store: Store, history: History = NO_HISTORY) -> RebuildResult:
    """Ingest `history` as `absorb_history` does, and also store URL counts per source.

    Raw file counts come from the latest sync, which is this one if `history` includes files.
    """
    ledger = store.ledger
    absorb_history(store, History(ledger=history.ledger))
    n_before = ledger.size()
    sync_result = (
        None if history.files is None else sync_raw_files(store, history.files)
    )
    if sync_result and sync_result.scan.number == 1:
        n_raw = sync_result.added.n_rows + sync_result.added.n_left_out.total()
    else:
        n_raw = ledger.manifest.count_urls()

    files = ledger.manifest.files()
    url_counts = (n_raw, n_before, ledger.size())
    totals = create_small_df(
        store.spark, "raw long, ledger long, total long", [url_counts]
    )
    breakdown = store.breakdowns.write_next(build_breakdown_rows(files, totals))
    return RebuildResult(get_rejected_files(files), breakdown.rows.drop("edition"))


@as_only_writer
def record_runs(store: Store, batches: DataFrame, run_ids: Sequence[int]) -> None:
    """Add unseen URLs from cleaned batches to the ledger, attributing each to its first run."""
    store.ledger.record(keep_first_occurrences(store.ledger.unseen(batches)), run_ids)


def _recover_prior_state(
    store: Store, prior_ledger: DataFrame | None
) -> DataFrame | None:
    """Record reported runs missing from the ledger, and return any remaining URLs to ingest."""
    run_ids = sorted(set(store.reports.ids()) - set(store.ledger.run_ids()))
    if not run_ids and (prior_ledger is not None or store.ledger.exists()):
        return prior_ledger
    if run_ids:
        record_runs(store, store.reports.read(run_ids, _RUN_URLS_SCHEMA), run_ids)
    # URLs that those runs filtered out also count as seen, even if the original ledger is lost.
    batches = store.batches.read(
        set(run_ids) & set(store.batches.ids()), _RUN_URLS_SCHEMA
    )
    return union_results([batches, prior_ledger])
