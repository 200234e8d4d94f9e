"""Export stored runs to a CSV data folder for use by spreadsheets and the file-based jobs."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from postsieve.errors import MissingInputError
from postsieve.operators.cleaning import newest_first_order
from postsieve.operators.novelty import merge_ledger
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.lease import Lease
from postsieve.sources.ledger_export import write_ledger_file
from postsieve.sources.ledger_file import LedgerFile
from postsieve.sources.named_csv import write_named_files
from postsieve.sources.store import Store


def publish_runs(
    store: Store, folder: str, run_ids: Sequence[int] | None = None
) -> None:
    """Write `raw/<batch label>.csv`, `output/<report label>.csv` and then `seen_jobs.csv`.

    By default all labelled runs are written. Of runs with the same label, the last has the file. A
    ledger that the folder already has keeps its URLs. This layout has one file for each batch and
    one for the ledger; `export_csv` and `write_ledger` write large ones in parallel.

    Raises:
        MissingInputError: a named run has no record, and so no labels.
        UnusableFileError: the folder's ledger is damaged, and would lose URLs.
    """
    labelled_runs = store.run_records(run_ids).filter(F.col("batch_label").isNotNull())
    runs = sorted(
        labelled_runs.select("run_id", "batch_label", "report_label").collect()
    )
    if missing_run_ids := sorted(set(run_ids or ()) - {run.run_id for run in runs}):
        raise MissingInputError(
            f"{store.root} has no labels for run {missing_run_ids[0]}"
        )

    ledger_file = LedgerFile(store.spark, folder)
    with Lease(store.spark, folder).held():
        file_urls = None if ledger_file.is_within(store.ledger) else ledger_file.urls()
        _publish(
            store.batches,
            {run.run_id: run.batch_label for run in runs},
            f"{folder}/raw",
        )
        _publish(
            store.reports,
            {run.run_id: run.report_label for run in runs},
            f"{folder}/output",
        )
        if file_urls is None:
            ledger_file.write_from(store.ledger)
        else:
            store_urls = store.ledger.entries().select("job_url")
            write_ledger_file(merge_ledger(store_urls, file_urls), folder)


def _publish(table: BatchTable, labels: dict[int, str], folder: str) -> None:
    last_run_by_label = {
        labels[run_id]: run_id for run_id in table.ids() if run_id in labels
    }
    if file_names := {
        run_id: f"{label}.csv" for label, run_id in last_run_by_label.items()
    }:
        rows = table.read(file_names)
        write_named_files(rows, "run_id", file_names, folder, newest_first_order(rows))
