"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text) and `labels` (doc_id, toxic). Vocabulary files are loaded from `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm import (
    byte_bpe,
    decontamination,
    minhash,
    periodic_runs,
    pii,
    quality,
    repeated_spans,
    secret_scan,
    simhash,
    token_counts,
    token_shards,
    toxicity,
)
from postsieve.llm.pii_labelers import BASE_ENTITY_TYPES, ENTITY_TYPES
from postsieve.llm.secret_examples import generate_synthetic_findings
from postsieve.llm.vocabulary import Vocabulary
from postsieve.scratch import scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", BYTE_VOCABULARY)
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_fertility_vocabularies() -> list[Vocabulary]:
    """Load the vocabularies that the quality filters use to measure tokenizer fertility."""
    return [Vocabulary.read(name) for name in FERTILITY_VOCABULARIES]


def train_default_secret_model(spark: SparkSession) -> secret_scan.SecretModel:
    """Train the secret detection random forest on the built-in synthetic findings."""
    return secret_scan.train_secret_model(generate_synthetic_findings(spark))


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Return the token count, SHA-256 digests and packed IDs for `byte_bpe.round_trip` output."""
    return round_trip_df.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    digests_df = with_digests(
        byte_bpe.round_trip(docs, Vocabulary.read(BYTE_VOCABULARY))
    )
    return digests_df.drop("packed_ids")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed 2,048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.count_tokens(docs, Vocabulary.read(WORD_VOCABULARY))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.assess_quality(docs, get_fertility_vocabularies()).drop("document")


def token_shard_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compressed token shards, then read back each document's offset and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    path = scratch_folder(spark, "tokens")
    token_shards.write_shards(
        docs, path, Vocabulary.read(WORD_VOCABULARY), END_OF_DOCUMENT
    )
    return token_shards.read_shards(spark, path).select(
        "doc_id",
        "start",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("packed_ids").alias("ids_crc32"),
    )


def redacted_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count, secret offsets as `start:end`, and redacted text."""
    docs = read_table(spark, sf_dir, "documents")
    return secret_scan.scan_secrets(docs, train_default_secret_model(spark)).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        _format_spans(F.col("secrets"), "start", "end").alias("spans"),
        "text",
    )


def span_deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    return repeated_spans.remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs = read_table(spark, sf_dir, "documents")
    return decontamination.mark_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def filter_by_kind(spans_col: str, kind: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"] == kind)

    def format_by_kind(spans_col: str) -> Column:
        return _format_spans(
            F.concat(*(filter_by_kind(spans_col, kind) for kind in ENTITY_TYPES)),
            "kind",
            "start",
            "end",
        )

    pii_df = pii.detect_pii(read_table(spark, sf_dir, "documents"))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_ENTITY_TYPES
        ),
        F.sha2(format_by_kind("base"), 256).alias("base_sha256"),
        format_by_kind("spans").alias("spans"),
    )


def simhash_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID among its exact and near duplicates."""
    docs = read_table(spark, sf_dir, "documents")
    groups_df = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def minhash_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the minimum ID in its connected component.

    Documents are connected when their Jaccard similarity is at least 80%.
    """
    docs = read_table(spark, sf_dir, "documents")
    return minhash.find_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=4)
    ).drop("document")


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise `find_periodic_runs` output.

    Returns each document's longest run, plus digests of all its runs and its remaining words.
    """
    formatted_runs = F.transform(
        "runs", lambda run: F.printf(F.lit("%d,%d,%d\n"), *_run_fields(run))
    )
    remaining_words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    start, length, period = _run_fields(F.col("longest"))
    return runs_df.withColumn("longest", periodic_runs.longest_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(remaining_words, " "), 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted_spans, ",")


def _run_fields(run: Column) -> list[Column]:
    return [run["start"], run["length"], run["period"]]
