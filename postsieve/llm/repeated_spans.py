"""Substring deduplication: keep only the first occurrence of each sentence span in the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, split_batches, map_batches
from postsieve.llm.documents import sanitized_text
from postsieve.llm.kernels.ragged import Ragged, concat_ranges
from postsieve.llm.kernels.sentences import Sentences

# Number of spans (24 MB) that a task buffers and deduplicates locally before the shuffle.
DEDUP_BATCH_SIZE = 1 << 20

_SPAN_KEY_COLUMNS = ["high", "low", "salt"]


@dataclass(frozen=True)
class SpanRule:
    """Settings for sentence splitting and minimum span size.

    A span is at least `min_sentences` consecutive sentences with at least `min_bytes` bytes,
    excluding whitespace. That is usually three or four sentences, so common phrases are preserved.
    By default the sentence delimiters in `marks` include clause punctuation. A passage pasted into
    other text rarely contains enough complete sentences, so `marks=".!?"` would often miss it.

    Transcripts, tables and lists may have no punctuation, so sentences longer than `max_words`
    words are split at content-defined boundaries. Set it to `None` to disable this.
    """

    min_sentences: int = 2
    min_bytes: int = 100
    marks: str = ".!?;:,"
    max_words: int | None = 16

    def sentences(self, texts: pa.Array) -> Sentences:
        return Sentences.of(Ragged.from_arrow(texts), self.marks, self.max_words)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans, returning `doc_id`, `n_removed`, `n_sentences` and `text` per row.

    A sentence is removed if it belongs to a span that occurs in a document with a lower ID, or
    earlier in the same document. Span comparison ignores whitespace. `rule` defines the sentence
    boundaries. By default clauses and chunks of long sentences count as sentences, including in
    both counts, so a passage can be removed from the middle of an otherwise unique sentence.

    Rows with the same ID are not deduplicated against each other. A row with a null ID cannot be
    ordered, so only its internal duplicates are removed. Null text is returned as an empty string,
    and texts may have any length. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    spans_df = _extract_spans(texts.filter(F.col("doc_id").isNotNull()), rule)

    # Repartition once so that both sides of the join reuse the same shuffle.
    spans_df = spans_df.repartition(*_SPAN_KEY_COLUMNS)
    first_seen_df = spans_df.groupBy(*_SPAN_KEY_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    repeated_df = spans_df.join(
        first_seen_df.filter("n > 1 OR salt > 0"), _SPAN_KEY_COLUMNS
    )
    duplicates_df = repeated_df.filter("doc_id > first_id OR salt > 0")
    duplicate_hashes_df = duplicates_df.groupBy("doc_id").agg(
        F.collect_set("high").alias("lost")
    )

    def remove_duplicate_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for block in split_batches(batches, "text"):
            sentences = rule.sentences(block["text"])
            duplicate_mask = _build_duplicate_sentence_mask(
                sentences, Ragged.from_arrow(block["lost"]), rule
            )
            yield {
                "doc_id": block["doc_id"],
                "n_removed": sentences.starts.count(duplicate_mask),
                "n_sentences": sentences.starts.lengths,
                "text": sentences.without(duplicate_mask).to_binary(),
            }

    # Null IDs never match in the join, so salt them with a hash of the text to avoid skew.
    null_id_salt = F.when(F.col("doc_id").isNull(), F.hash("text")).otherwise(0)
    duplicate_hashes_df = duplicate_hashes_df.withColumn(
        "spread", F.col("doc_id").isNull().cast("int")
    )
    joined_df = texts.withColumn("spread", null_id_salt).join(
        duplicate_hashes_df, ["doc_id", "spread"], "left"
    )
    joined_df = joined_df.select(
        "doc_id", "text", F.coalesce("lost", F.array()).alias("lost")
    )
    return map_batches(
        joined_df,
        remove_duplicate_sentences,
        "doc_id long, n_removed long, n_sentences long, text string",
    )


def _extract_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the hash, `salt` and `doc_id` of each span.

    `salt` is 0 unless the batch has the same span in an earlier document. To limit skew, a task
    emits a span unsalted only once per `DEDUP_BATCH_SIZE` spans, regardless of its frequency.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for block in split_batches(batches, "text"):
            sentences = rule.sentences(block["text"])
            starts, stops = sentences.spans(rule.min_sentences, rule.min_bytes)
            doc_ids = block["doc_id"].to_numpy()[sentences.starts.row_at(starts)]
            buffer.append(np.column_stack([sentences.hashes(starts, stops), doc_ids]))
            if sum(map(len, buffer)) >= DEDUP_BATCH_SIZE:
                yield _deduplicate_and_salt(np.vstack(buffer))
                buffer = []
        if buffer:
            yield _deduplicate_and_salt(np.vstack(buffer))

    schema = (
        "high long NOT NULL, low long NOT NULL, salt int NOT NULL, doc_id long NOT NULL"
    )
    return map_batches(texts, hash_spans, schema)


def _deduplicate_and_salt(spans: np.ndarray) -> Columns:
    """Deduplicate spans per document, and salt those found in an earlier document in the batch."""
    high, low, doc_ids = spans[np.argsort(spans[:, 0], kind="stable")].T
    is_group_start = np.ones(len(high), np.bool_)
    is_group_start[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    is_distinct = is_group_start | (doc_ids != np.roll(doc_ids, 1))
    high, low, doc_ids, is_group_start = (
        column[is_distinct] for column in (high, low, doc_ids, is_group_start)
    )
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return {
        "high": high,
        "low": low,
        "salt": (doc_ids > min_doc_ids) * (1 + doc_ids % 65521),
        "doc_id": doc_ids,
    }


def _build_duplicate_sentence_mask(
    sentences: Sentences, duplicate_hashes: Ragged, rule: SpanRule
) -> np.ndarray:
    """Flag sentences in spans listed in their row's `duplicate_hashes` or seen earlier in it."""
    starts, stops = sentences.spans(rule.min_sentences, rule.min_bytes)
    keys = sentences.hashes(starts, stops)[:, 0] + sentences.starts.row_at(starts)
    is_duplicate = np.ones(len(keys), np.bool_)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    in_earlier_doc = pc.is_in(
        keys, pa.array(duplicate_hashes.values + duplicate_hashes.row_numbers)
    )
    is_duplicate |= in_earlier_doc.to_numpy(zero_copy_only=False)
    sentence_mask = np.zeros(len(sentences.starts.values), np.bool_)
    sentence_mask[
        concat_ranges(starts[is_duplicate], (stops - starts)[is_duplicate])
    ] = True
    return sentence_mask
