"""Display views of batches and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.columns import POSTING_TYPES, PREVIEW_COLUMNS, VIEW_COLUMNS
from postsieve.operators.cleaning import newest_first_order, sort_newest
from postsieve.operators.ranking import number_rows, top_per_group

PREVIEW_ROWS = 10


def view_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select location, URL, company and title, followed by any `extra_cols`."""
    return df.select(*VIEW_COLUMNS, *extra_cols)


def preview_top(batch: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the `n` newest postings in a batch, filling missing columns with nulls."""
    return _select_preview_columns(sort_newest(batch).limit(n), [])


def preview_runs(batches: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the `n` newest postings in each run's batch, numbered by `row_no`."""
    order = newest_first_order(batches) or [F.asc_nulls_last("job_url")]
    return _select_preview_columns(
        top_per_group(batches, ["run_id"], order, n, "row_no"), ["run_id", "row_no"]
    )


def numbered_listing(new_df: DataFrame) -> DataFrame:
    """Return all rows with a global `row_no`, numbered from newest to oldest."""
    view_df = view_columns(new_df, "seq", "date_posted")
    numbered = number_rows(view_df, [*newest_first_order(view_df), "seq"], "row_no")
    return numbered.select("row_no", "seq", "date_posted", *VIEW_COLUMNS)


def _select_preview_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    preview_cols = [
        (
            name
            if name in df.columns
            else F.lit(None).cast(POSTING_TYPES[name]).alias(name)
        )
        for name in PREVIEW_COLUMNS
    ]
    return df.select(*leading_cols, *preview_cols)
