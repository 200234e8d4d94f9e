"""The `seen_jobs.csv` of a data folder, read and written only when that would change something.

The file holds all history, so parsing it in every run would cost more than the run itself. A stored
ledger therefore keeps a mark for each edition of the file, by place, size and time, whose URLs it
holds. Marks are made last, so a job that stops part-way reads or writes the file again.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postsieve import filesystem
from postsieve.errors import InvalidFileError
from postsieve.frames import create_empty_df
from postsieve.sources.csv_folder import LEDGER_FILE
from postsieve.sources.ledger import Ledger
from postsieve.sources.ledger_export import scan_ledger, write_ledger_file


@dataclass(frozen=True)
class LedgerFile:
    """The ledger file in `root`. An invalid file raises if `strict`, otherwise logs a warning."""

    spark: SparkSession
    root: str
    strict: bool = True

    @property
    def path(self) -> str:
        return f"{self.root}/{LEDGER_FILE}"

    def exists(self) -> bool:
        """Return whether the ledger file exists, without validating it."""
        return filesystem.exists(self.spark, self.path)

    def urls(self) -> DataFrame:
        """Return the URLs in the file, or an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, "job_url string")
        return scan_ledger(self.spark, self.path, strict=self.strict)

    def is_within(self, ledger: Ledger) -> bool:
        """Return whether `ledger` is known to contain all the file's URLs, without reading them."""
        if not self.exists():
            return True
        marker_path = self._mark(ledger)
        return (
            bool(marker_path)
            and filesystem.exists(self.spark, marker_path)
            and ledger.exists()
        )

    @contextmanager
    def absorbing(self, ledger: Ledger) -> Iterator[DataFrame | None]:
        """Yield the URLs for the caller to import into `ledger`, or None if it already has them."""
        if self.is_within(ledger):
            yield None
            return
        marker_path = self._mark(ledger)
        try:
            urls = scan_ledger(self.spark, self.path)
        except InvalidFileError:
            if self.strict:
                raise
            urls, marker_path = self.urls(), None
        yield urls
        if marker_path:
            filesystem.create_mark(self.spark, marker_path)

    def write_from(self, ledger: Ledger) -> None:
        """Export the ledger's URLs to the file, unless it is already an up-to-date export.

        The ledger is append-only, so its size is enough to detect changes.
        """
        n_keys = ledger.size()
        marker_path = self._mark(ledger)
        if marker_path and filesystem.exists(self.spark, f"{marker_path}_{n_keys}"):
            return
        write_ledger_file(ledger.entries(), self.root)
        marker_path = self._mark(ledger)
        for path in (marker_path, f"{marker_path}_{n_keys}"):
            filesystem.create_mark(self.spark, path)

    def _mark(self, ledger: Ledger) -> str | None:
        """Return the marker path for this file version, or None if it is not a single file."""
        if not filesystem.is_file(self.spark, self.path):
            return None
        return f"{ledger.path}/editions/{filesystem.get_file_fingerprint(self.spark, self.path)}"
