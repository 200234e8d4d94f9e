"""Helpers for reading document text and for filtering and updating document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.scratch import materialize


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def document_key() -> Column:
    """Build a non-null `document` key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(sanitized_text()).alias("digest")
    ).alias("document")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose key is in `exclusions.document`, preserving all columns."""
    keys = materialize(exclusions.select("document"), "unwanted")
    keyed_docs = docs.select(document_key(), row_struct())
    return keyed_docs.join(keys, "document", "left_anti").select("row.*")


def replace_text(df: DataFrame) -> DataFrame:
    """Unpack the `row` struct, setting `text` to `new_text` and updating `n_chars` if present."""
    is_changed = F.col("new_text") != F.coalesce("row.text", F.lit(""))
    row = F.col("row").withField("text", F.col("new_text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length("new_text").cast(row_schema["n_chars"].dataType)
        )
    return df.select(
        F.when(is_changed, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")
