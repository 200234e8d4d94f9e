"""Reports that audit a data folder and reconcile it with the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import csv_text
from postsieve.operators.joins import salted_join
from postsieve.operators.novelty import unseen
from postsieve.operators.unions import sum_by_key, union_by_name, url_membership
from postsieve.sources.csv_folder import OUTPUT_FILES, RAW_FILES, matches
from postsieve.sources.csv_records import (
    summarize_files,
    indexed_urls,
    inspect_files,
    url_index,
)


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, with record, short-record and null-URL counts for valid files."""
    is_relevant = matches(RAW_FILES) | matches(OUTPUT_FILES)
    records = (
        inspect_files(files.filter(is_relevant))
        .withColumn("record", F.explode_outer("records"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
    )
    url = F.get("fields", (F.array_position("header", "job_url") - 1).cast("int"))
    n_records = F.count("record")
    counts = {
        "n_records": n_records,
        "n_short": F.count_if(F.array_size("fields") < F.array_size("header")),
        "n_no_url": n_records - F.count_if(csv_text.has_value(url)),
    }
    is_valid = F.col("status") == "ok"
    audited = records.groupBy("path", "status").agg(
        *(F.when(is_valid, count).alias(name) for name, count in counts.items())
    )
    return union_by_name(
        audited,
        files.filter(~is_relevant).select("path", F.lit("ignored").alias("status")),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Profile each column of the valid raw files: file and value counts, positions and mtimes."""
    value_counts = F.aggregate(
        "records",
        F.array_repeat(F.lit(0).cast("long"), F.size("header")),
        lambda counts, record: F.zip_with(
            counts,
            csv_text.split_fields(record),
            lambda n, field: F.when(csv_text.has_value(field), n + 1).otherwise(n),
        ),
    )
    per_column = (
        inspect_files(files.filter(matches(RAW_FILES)))
        .filter(F.col("status") == "ok")
        .select("*", F.posexplode(value_counts).alias("index", "n_values"))
        .withColumns(
            {"column_name": F.get("header", "index"), "position": F.col("index") + 1}
        )
        .filter(F.array_position("header", F.col("column_name")) == F.col("position"))
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("first_record") == 0).alias("n_files"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
            F.sum("n_values").alias("n_values"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    # Every valid file has `job_url`, so the maximum `n_files` equals the total file count.
    n_files_without = F.max("n_files").over(Window.partitionBy()) - F.col("n_files")
    leading_cols = ["column_name", "n_files", n_files_without.alias("n_files_without")]
    return per_column.select(*leading_cols, *per_column.columns[2:])


def source_breakdown(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count distinct URLs per valid file of a `url_index`, in all files, in the ledger and overall.

    Sources overlap, so the counts may not sum to the total. The file count in the `raw` row
    includes invalid files.
    """
    totals = source_totals(url_membership(in_raw=indexed_urls(index), in_ledger=ledger))
    return build_breakdown_rows(summarize_files(index), totals)


def source_totals(urls: DataFrame) -> DataFrame:
    """Return a single row of distinct URL counts: `in_raw`, `in_ledger` and total."""
    return urls.agg(
        F.count_if("in_raw").alias("raw"),
        F.count_if("in_ledger").alias("ledger"),
        F.count("*").alias("total"),
    )


def build_breakdown_rows(files: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the `source_breakdown` rows from `summarize_files` and `source_totals` output."""
    per_file = files.filter(F.col("status") == "ok").select(
        F.lit("file").alias("kind"),
        F.col("path").alias("source"),
        "n_urls",
        F.lit(1).cast("long").alias("n_files"),
    )
    n_files = F.when(F.col("kind") == "raw", files.agg(F.count("*")).scalar())
    overall = totals.unpivot([], ["raw", "ledger", "total"], "kind", "n_urls")
    return per_file.unionByName(
        overall.withColumns({"source": F.col("kind"), "n_files": n_files})
    )


def removable_files(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count total and unrecorded URLs for each valid file of a `url_index`.

    `n_only_here` counts the unrecorded URLs that appear in no other file. A file is `removable` if
    all its URLs are in the ledger, since no rebuild would then depend on it.
    """
    urls = indexed_urls(index).select("path", "job_url")
    unrecorded = unseen(
        urls.groupBy("job_url").agg(F.count("*").alias("n_holders")), ledger
    )
    unrecorded_counts = (
        salted_join(urls, unrecorded, ["job_url"], "inner", spread_by=["path"])
        .groupBy("path")
        .agg(
            F.count("*").alias("n_unrecorded"),
            F.count_if(F.col("n_holders") == 1).alias("n_only_here"),
        )
    )
    url_counts = index.filter(F.col("status") == "ok").select(
        "path", F.size("urls").alias("n_urls")
    )
    return sum_by_key(["path"], url_counts, unrecorded_counts).withColumn(
        "removable", F.col("n_unrecorded") == 0
    )


def reconcile_ledger(
    ledger: DataFrame, files: DataFrame, results: DataFrame
) -> DataFrame:
    """Count URLs by their membership in the ledger, raw files, output files and results."""
    sources = {
        "in_ledger": ledger,
        "in_raw": _read_file_urls(files, RAW_FILES),
        "in_output": _read_file_urls(files, OUTPUT_FILES),
        "in_results": results,
    }
    return url_membership(**sources).groupBy(*sources).agg(F.count("*").alias("n_urls"))


def unreported_urls(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return raw-file URLs missing from all reports and the ledger, each with its earliest file.

    The next rebuild would mark them as seen even though they were never reported.
    """
    raw_urls = (
        _read_file_urls(files, RAW_FILES)
        .groupBy("job_url")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("modified_at", "path")).alias("first"),
        )
    )
    return unseen(
        raw_urls, union_by_name(ledger, _read_file_urls(files, OUTPUT_FILES))
    ).select(
        "job_url",
        "n_files",
        F.col("first.path").alias("first_path"),
        F.col("first.modified_at").alias("first_modified"),
    )


def _read_file_urls(files: DataFrame, glob: str) -> DataFrame:
    return indexed_urls(url_index(files, glob))
