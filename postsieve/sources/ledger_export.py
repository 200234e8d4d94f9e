"""Export and import a ledger as a single-column table of URLs, to move it between installations."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import filesystem
from postsieve.errors import InputError, MissingLedgerError, InvalidFileError
from postsieve.frames import create_empty_df
from postsieve.operators.novelty import distinct_keys, non_null_keys
from postsieve.sources.batch_table import FORMAT_OPTIONS
from postsieve.sources.csv_folder import LEDGER_FILE, read_folder
from postsieve.sources.csv_records import get_rejected_files, stage_records
from postsieve.sources.named_csv import write_named_files

log = logging.getLogger(__name__)

# Keeps each exported file small enough for a single task to validate and read.
URLS_PER_FILE = 250_000

_STATUS_MESSAGES = {
    "empty": "no header",
    "malformed": "an open quote or an over-long record",
    "no_key": "no column job_url",
}


def write_ledger(ledger: DataFrame, path: str, file_format: str = "csv") -> None:
    """Export distinct URLs to a new directory. CSV cannot represent an empty URL and omits it."""
    urls = distinct_keys(ledger)
    if file_format == "csv":
        urls = urls.filter(F.col("job_url") != "")
    options = FORMAT_OPTIONS[file_format]
    urls.write.save(path, file_format, maxRecordsPerFile=URLS_PER_FILE, **options)


def write_ledger_file(urls: DataFrame, folder: str) -> None:
    """Make distinct URLs, less the empty one, the `seen_jobs.csv` of a data folder, in one step."""
    df = urls.filter(F.col("job_url") != "").select("job_url", F.lit(0).alias("file"))
    write_named_files(df, "file", {0: LEDGER_FILE}, folder, [F.col("job_url")])


def scan_ledger(
    spark: SparkSession, path: str, file_format: str = "csv", *, strict: bool = True
) -> DataFrame:
    """Read the URLs from an exported ledger, either a single file or a directory of files.

    If `strict`, raise when the ledger is missing or a file has no `job_url` column, an unclosed
    quote or a record with too many fields. Otherwise, log a warning and read the valid files.
    """

    def raise_or_warn(error: InputError) -> None:
        if strict:
            raise error
        log.warning("going on without part or all of the exported ledger: %s", error)

    if not filesystem.exists(spark, path):
        raise_or_warn(MissingLedgerError(f"{path} does not exist"))
        return create_empty_df(spark, "job_url string")
    urls, error_message = (_read_csv if file_format == "csv" else _read_parquet)(
        spark, path
    )
    if error_message:
        raise_or_warn(
            InvalidFileError(f"cannot use the ledger {path}: {error_message}")
        )
    return non_null_keys(urls)


def _read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    records, statuses = stage_records(read_folder(spark, path))
    first_occurrences = records.groupBy("path", "job_url").agg(
        F.min("record_no").alias("record_no")
    )
    urls = first_occurrences.orderBy("path", "record_no")
    if rejected_file := get_rejected_files(statuses).orderBy("path").first():
        return (
            urls,
            f"{rejected_file.path or 'it'} has {_STATUS_MESSAGES[rejected_file.status]}",
        )
    return urls, "no files" if statuses.isEmpty() else None


def _read_parquet(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    try:
        df = spark.read.load(path, "parquet", **FORMAT_OPTIONS["parquet"])
    except AnalysisException:
        return create_empty_df(spark, "job_url string"), "no files"
    if "job_url" not in df.columns:
        return create_empty_df(spark, "job_url string"), _STATUS_MESSAGES["no_key"]
    return df, None
