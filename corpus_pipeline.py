"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes text of any
length without truncation, accepts null and duplicate ids, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from postsieve.llm import (
    byte_bpe,
    decontamination,
    quality,
    queries,
    secret_scan,
    simhash,
)
from postsieve.llm.vocabulary import Vocabulary
from postsieve.scratch import scratch_folder, scratch_scope, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs, queries.get_fertility_vocabularies())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, repeated rows included."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and null items never match."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text stays null."""
    return secret_scan.redact_secrets(docs, queries.train_default_secret_model(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text.

    Null text is treated as empty, and duplicate rows each produce an output row.
    """
    return queries.with_digests(
        byte_bpe.round_trip(docs, Vocabulary.read(queries.BYTE_VOCABULARY))
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    stages_dir = scratch_folder(spark, "stages")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{stages_dir}/{name}")
    return docs
