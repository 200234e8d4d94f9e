"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, map_batches, map_column
from postsieve.llm.documents import document_key, row_struct, sanitized_text
from postsieve.llm.kernels import golay
from postsieve.llm.kernels.ragged import Ragged, partition_by_size
from postsieve.operators.components import connected_components
from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import first_per_group
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize

HASH_SEED = 42
# Buckets are split into slices of about this many fingerprints, which tasks compare pairwise.
SLICE_SIZE = 1024
# Approximate limit on the comparisons or edges that a task holds in memory at once.
PAIR_BATCH_SIZE = 1 << 20


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum id).

    Fingerprints share an edge if their Hamming distance is at most `max_distance`, and each group
    is a connected component. No edge is missed. Null and empty texts have fingerprint zero and are
    matched like any other. Ids may repeat. The minimum ignores nulls, so a group with only null ids
    has a null `component_id`. `group` is one of the group's fingerprints and is never null.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    min_ids = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("document.doc_id").alias("first_id")
    )
    min_ids = materialize(min_ids, "fingerprints")

    labels = connected_components(
        find_near_duplicate_edges(min_ids.select("fingerprint"), max_distance)
    )
    labels = labels.withColumnRenamed("node", "fingerprint")
    component_ids = (
        min_ids.join(labels, "fingerprint")
        .groupBy("label")
        .agg(F.min("first_id").alias("id"))
    )
    components = salted_join(
        labels, component_ids, ["label"], "inner", spread_by=["fingerprint"]
    )
    assignments = min_ids.join(components, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("id", "first_id").alias("component_id"),
        F.coalesce("label", "fingerprint").alias("group"),
    )
    members = salted_join(
        doc_fingerprints, assignments, ["fingerprint"], "inner", spread_by=["document"]
    )
    return members.select(
        "document.doc_id", "fingerprint", "component_id", "group", "document"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, with all its columns.

    Null and empty texts form one group, and identical rows are deduplicated. Other columns may have
    any names, and empty input returns no rows.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical = materialize(
        first_per_group(min_id_rows, ["group"], ["document"]), "winners"
    )
    # One aggregation matches the canonical keys and deduplicates rows, so texts are shuffled once.
    combined = union_by_name(
        docs.select(document_key(), row_struct()), canonical.select("document", "group")
    )
    deduplicated = combined.groupBy("document").agg(
        F.first("row", ignorenulls=True).alias("row"), F.count("group").alias("n_won")
    )
    return deduplicated.filter("n_won > 0").select("row.*")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `document` key and SimHash `fingerprint` (a long).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text shorter than a shingle counts as one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = [_shingle_hashes(text, shingle_words) for text in encoded]
        lengths = np.fromiter(map(len, hashes), np.int64)
        return {
            "fingerprint": _majority_bits(
                Ragged.from_lengths(np.concatenate(hashes), lengths)
            )
        }

    return map_column(
        docs.select(document_key(), sanitized_text()),
        "text",
        compute_fingerprints,
        "fingerprint long",
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all near-duplicate pairs."""

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unsigned = batch["fingerprint"].to_numpy().view(np.uint64)
            key_fingerprints, keys = golay.generate_fuzzy_keys(unsigned, max_distance)
            yield {
                "fingerprint": key_fingerprints.view(np.int64),
                "key": keys.view(np.int64),
            }

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = np.zeros((2, 0), np.int64)
        for batch in batches:
            left = Ragged.from_arrow(batch["left"])
            right = Ragged.from_arrow(batch["right"])
            for near_pairs in _find_near_pairs(left, right, max_distance):
                edges = np.hstack([edges, near_pairs])
                if edges.shape[1] > PAIR_BATCH_SIZE:
                    yield dict(zip("ab", _compact_edges(edges)))
                    edges = edges[:, :0]
        yield dict(zip("ab", _compact_edges(edges)))

    keyed = map_batches(
        distinct_fingerprints, add_bucket_keys, "fingerprint long, key long"
    )
    buckets = materialize(keyed.groupBy("key").count().filter("count > 1"), "buckets")
    members = salted_join(
        keyed, buckets, ["key"], "inner", spread_by=["fingerprint"], counts=buckets
    )
    n_slices = F.ceil(F.col("count") / SLICE_SIZE)
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    slices = members.groupBy("key", n_slices.alias("n_slices"), slice_id.alias("slice"))
    slices = slices.agg(F.collect_list("fingerprint").alias("right"))
    right_slice_id = F.explode(F.sequence("slice", F.col("n_slices") - 1)).alias(
        "slice"
    )
    slice_pairs = slices.select("key", right_slice_id, F.col("right").alias("left"))
    slice_pairs = slice_pairs.join(slices, ["key", "slice"]).select("left", "right")
    # A retried task may emit different edges for the same components. Materialize them before any
    # shuffle so that partial outputs from different attempts are never mixed.
    return materialize(
        map_batches(slice_pairs, verify_candidates, "a long, b long"), "links"
    )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64)


def _majority_bits(hashes: Ragged) -> np.ndarray:
    nonempty_rows = np.flatnonzero(hashes.lengths)
    starts = hashes.offsets[nonempty_rows]
    sizes = hashes.lengths[nonempty_rows]
    signed = hashes.values.view(np.int64)
    result = np.zeros(len(hashes), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat(signed >> bit & 1, starts)
        result[nonempty_rows] |= (2 * bit_counts > sizes).astype(np.int64) << bit
    return result


def _find_near_pairs(
    left: Ragged, right: Ragged, max_distance: int
) -> Iterator[np.ndarray]:
    rows = left.row_numbers
    for start, stop in partition_by_size(right.lengths[rows], PAIR_BATCH_SIZE):
        candidates = right.take(rows[start:stop])
        left_values = np.repeat(left.values[start:stop], candidates.lengths)
        distances = np.bitwise_count((left_values ^ candidates.values).view(np.uint64))
        is_near = (distances > 0) & (distances <= max_distance)
        yield np.stack([left_values[is_near], candidates.values[is_near]])


def _compact_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's edges to one per node, pointing to the minimum node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    (a, b), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])
