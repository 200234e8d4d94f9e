"""Near-duplicate detection using MinHash LSH and the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes whose signatures match in a band share an LSH bucket. Each member gets an edge to the
   bucket's minimum node (its hub), so the edge count is linear in bucket size, not quadratic.
3. Candidate edges are verified against the full shingle sets and merged into connected components.
4. Two members may be similar to each other but not to their hub, so buckets that still span several
   components go through an exact similarity join with prefix filtering on the rarest shingles (Xiao
   et al., "Efficient similarity joins for near duplicate detection", 2008). Documents that only
   share boilerplate have no rare shingle in common and are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.frames import estimate_size_bytes
from postsieve.llm.blocks import BLOCK_BYTES, Columns, map_batches, map_column
from postsieve.llm.documents import document_key, sanitized_text, exclude_documents
from postsieve.llm.kernels import one_permutation
from postsieve.llm.kernels.ragged import Ragged, partition_by_size
from postsieve.operators.components import connected_components
from postsieve.operators.joins import prefilter_by_keys, salted_join
from postsieve.scratch import BYTES_PER_TASK, materialize

# Number of hubs each node is compared with in the first pass, ranked by shared bands. Unresolved
# candidates fall through to the exact similarity join, so this value does not affect results.
FIRST_HUBS = 3
# Target number of shingles per comparison slice. Each text also adds a fixed overhead, which
# bounds the number of texts per slice.
SLICE_SHINGLES = 100_000
_TEXT_OVERHEAD = 200
# Approximate number of edges a task buffers before compacting them.
FOLDED_LINKS = 1 << 20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage.
        n_bands, band_bins: number of bands per signature and bins per band. A pair with similarity
            `s` shares no bucket with probability `(1 - s ** band_bins) ** n_bands`: by default
            3e-6 at 0.8, and below 1e-12 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.n_bands, self.band_bins) < 1
        ):
            raise ValueError(
                f"{self} needs positive numbers, and a percentage of at most 100"
            )

    def sets_of(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes."""
        return one_permutation.build_shingle_sets(
            Ragged.from_arrow(texts), self.shingle_words
        )


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the `document` key for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that is
    the row's own id. Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than
    a shingle counts as one shingle. Texts are never truncated.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows and ids each
    produce an output row. Null ids are ignored in the minimum, so a component with only null ids
    has a null `component_id` and is kept. Other columns are ignored. Empty input returns no rows.
    """
    signatures = materialize(_compute_lsh_buckets(docs, config), "signatures")
    has_words = F.col("n_shingles") > 0
    distinct_sets = signatures.filter(has_words).groupBy("digest", "n_shingles")
    distinct_sets = distinct_sets.agg(
        F.min("document.doc_id").alias("first_id"),
        F.min("document").alias("document"),
        F.first("buckets").alias("buckets"),
    )
    with_node_ids = distinct_sets.withColumn("node", F.monotonically_increasing_id())
    nodes = materialize(with_node_ids, "nodes", like=signatures)

    components = nodes.join(_find_components(docs, nodes, config), "node")
    min_ids = components.groupBy("label").agg(F.min("first_id").alias("least_id"))
    components = salted_join(
        components, min_ids, ["label"], "inner", spread_by=["node"]
    )
    ids_by_digest = nodes.join(
        components.select("node", "least_id"), "node", "left"
    ).select("digest", F.coalesce("least_id", "first_id").alias("least_id"))
    rows = signatures.select("document", "digest", "n_shingles")
    rows = salted_join(rows, ids_by_digest, ["digest"], "left", spread_by=["document"])
    component_id = F.when(has_words, F.col("least_id")).otherwise(
        F.col("document.doc_id")
    )
    return rows.select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns regardless of name."""
    return exclude_documents(
        docs, find_near_duplicates(docs, config).filter(~F.col("kept"))
    )


def _compute_lsh_buckets(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's `document` key and its shingle set's size, 128-bit `digest` and `buckets`."""

    def hash_batch(texts: pa.Array) -> Columns:
        shingle_sets = config.sets_of(texts)
        signatures = one_permutation.compute_signatures(
            shingle_sets, config.n_bands * config.band_bins
        )
        band_keys = one_permutation.compute_band_keys(signatures, config.n_bands).view(
            np.int64
        )
        return {
            "n_shingles": shingle_sets.lengths,
            "digest": [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
            "buckets": pa.FixedSizeListArray.from_arrays(
                band_keys.ravel(), config.n_bands
            ),
        }

    output_schema = "n_shingles long, digest binary, buckets array<long>"
    return map_column(
        docs.select(document_key(), sanitized_text()), "text", hash_batch, output_schema
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Assign a connected component `label` to each `node` that shares a bucket with another."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("node").alias("hub")
    )
    buckets = materialize(buckets.filter("count > 1"), "buckets", like=nodes)
    members = salted_join(
        node_buckets, buckets, ["bucket"], "inner", spread_by=["node"], counts=buckets
    )
    members = materialize(members.drop("count"), "members", like=nodes)
    candidates = nodes.select("node", "n_shingles", "document").join(
        members, "node", "left_semi"
    )
    texts = _get_node_texts(docs, materialize(candidates, "candidates", like=members))

    singletons = texts.select("node", "n_shingles", F.col("node").alias("label"))
    star_groups = materialize(
        _build_star_candidate_groups(members).join(singletons, "node"),
        "circles",
        like=members,
    )
    labels = _merge_labels(singletons, _verify_candidates(star_groups, texts, config))
    unresolved = _filter_mixed_label_buckets(members, labels).join(
        texts.select("node", "text"), "node"
    )
    unresolved = materialize(unresolved, "texts", like=texts)
    if unresolved.isEmpty():
        return labels
    candidate_groups = _build_candidate_groups(
        _select_prefix_shingles(unresolved, config)
    )
    return _merge_labels(labels, _verify_candidates(candidate_groups, texts, config))


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `node`, `n_shingles` and `text` for `nodes`. Texts are smaller than shingle sets."""
    texts = prefilter_by_keys(
        docs.select(document_key(), sanitized_text()), nodes, ["document"]
    )
    texts = texts.dropDuplicates(["document"]).join(nodes, "document")
    return materialize(texts.drop("document"), "texts", like=docs)


def _build_star_candidate_groups(members: DataFrame) -> DataFrame:
    """Build one candidate group (`circle`) per hub, with the hub as the probe for every `node`."""
    # A node has one row per band, so a single shuffle covers both the aggregation and the ranking.
    edges = (
        members.filter("node != hub").repartition("node").groupBy("node", "hub").count()
    )
    hub_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "hub")
    )
    edges = edges.withColumn("choice", hub_rank).filter(F.col("choice") <= FIRST_HUBS)
    endpoints = edges.selectExpr("hub AS circle", "explode(array(node, hub)) AS node")
    return endpoints.distinct().withColumn("is_probe", F.col("node") == F.col("circle"))


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge labels connected by `edges` into a single `label` per component."""
    label_mapping = connected_components(_compact_edges(edges)).toDF("label", "merged")
    relabeled = salted_join(
        labels, label_mapping, ["label"], "left", spread_by=["node"]
    )
    relabeled = relabeled.withColumn("label", F.coalesce("merged", "label")).drop(
        "merged"
    )
    return materialize(relabeled, "labels", like=labels)


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Compact each partition's materialized edges into star graphs to reduce global iterations."""

    def compact_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.stack([batch[endpoint].to_numpy() for endpoint in "ab"]))
            n_buffered += len(batch)
            if n_buffered >= FOLDED_LINKS:
                yield dict(
                    zip("ab", one_permutation.build_star_edges(np.hstack(buffer)))
                )
                buffer, n_buffered = [], 0
        if buffer:
            yield dict(zip("ab", one_permutation.build_star_edges(np.hstack(buffer))))

    n_partitions = estimate_size_bytes(edges) // BYTES_PER_TASK + 1
    return map_batches(
        edges.coalesce(n_partitions), compact_partition, "a long, b long"
    )


def _filter_mixed_label_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter `labels` to the nodes in buckets that contain more than one label."""
    by_bucket = members.join(labels, "node").groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("label") != F.max("label")).alias("is_divided")
    ).filter("is_divided")
    nodes = salted_join(
        members, mixed_buckets, ["bucket"], "left_semi", spread_by=["node"]
    )
    return labels.join(nodes, "node", "left_semi")


def _select_prefix_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Apply prefix filtering to select the shingles on which each text could match another.

    Two sets that must overlap in `k` shingles still share one after each drops its `k - 1` most
    frequent. Matching a set of equal or larger size requires a larger `k`; `is_rarest` flags that
    shorter prefix.
    """

    def shingle_batch(batch: pa.Array) -> Columns:
        shingle_sets = config.sets_of(batch)
        return {
            "shingle": shingle_sets.with_values(
                shingle_sets.values.view(np.int64)
            ).to_lists()
        }

    shingles = map_column(texts, "text", shingle_batch, "shingle array<long>")
    shingles = shingles.withColumn("shingle", F.explode("shingle"))
    doc_freqs = shingles.groupBy("shingle").count().filter("count > 1")
    doc_freqs = materialize(doc_freqs, "shingles", like=texts)
    with_freqs = salted_join(
        shingles, doc_freqs, ["shingle"], "inner", spread_by=["node"], counts=doc_freqs
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    rank = F.col("place")
    scaled_min_overlap = F.col("n_shingles") * config.percent
    prefixes = (
        with_freqs.withColumn(
            "place", F.row_number().over(frequency_window).cast("long")
        )
        .filter(rank * 100 >= scaled_min_overlap)
        .withColumn(
            "is_rarest", rank * (100 + config.percent) >= 2 * scaled_min_overlap
        )
    )
    return materialize(prefixes.drop("count", "place"), "shingles", like=texts)


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Group texts that share a prefix shingle across components, keyed by minimum label (`circle`).

    The largest component in a candidate group is already connected, so its nodes are compared only
    with the remaining nodes (the probes), not with each other.
    """
    shingles = prefixes.groupBy("shingle").agg(
        F.min("label").alias("circle"),
        (F.bool_or("is_rarest") & (F.min("label") != F.max("label"))).alias("may_link"),
    )
    candidates = salted_join(
        prefixes, shingles.filter("may_link"), ["shingle"], "inner", spread_by=["node"]
    )
    candidates = candidates.select("circle", "node", "n_shingles", "label").distinct()
    candidates = materialize(candidates, "circles", like=prefixes)
    label_counts = candidates.groupBy("circle", "label").count()
    largest = label_counts.groupBy("circle").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    candidates = salted_join(
        candidates, largest, ["circle"], "inner", spread_by=["node"]
    )
    return candidates.withColumn("is_probe", F.col("label") != F.col("main"))


def _verify_candidates(
    circles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare probes with their group by exact Jaccard similarity; return label edges `a`, `b`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in (batch["tile"] for batch in batches):
            sizes = pc.binary_length(tiles.flatten().field("text")).to_numpy()
            sizes = Ragged.from_lengths(sizes, tiles.value_lengths().to_numpy()).sums()
            for start, stop in partition_by_size(sizes, BLOCK_BYTES):
                yield dict(
                    zip(
                        "ab",
                        np.hstack([*_find_edges_in_tiles(tiles[start:stop], config)]),
                    )
                )

    # A retried task may emit different edges for the same components. Materialize them before any
    # shuffle so that partial outputs from different attempts are never mixed.
    edges = map_batches(_tiles(circles, texts), verify_partition, "a long, b long")
    return materialize(edges, "links", like=texts)


def _tiles(circles: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each candidate group and pair each probe slice with every slice, one `tile` per pair."""

    def count_slices(condition: Column) -> Column:
        weight = F.when(condition, F.col("n_shingles") + _TEXT_OVERHEAD).otherwise(0)
        return F.ceil(F.sum(weight) / SLICE_SHINGLES)

    is_probe = F.col("is_probe")
    slice_counts = circles.groupBy("circle").agg(
        count_slices(is_probe).alias("n_probing"),
        count_slices(~is_probe).alias("n_rest"),
    )
    node_hash = F.xxhash64("node")
    n_probing = F.col("n_probing")
    n_rest = F.col("n_rest")
    slice_id = F.when(is_probe, F.pmod(node_hash, n_probing)).otherwise(
        n_probing + F.pmod(node_hash, n_rest)
    )
    n_paired_slices = n_probing + F.when(is_probe, n_rest).otherwise(0)
    member = F.struct(
        "label", F.sign(F.col("own") - F.col("other")).alias("side"), "text"
    )
    return (
        salted_join(circles, slice_counts, ["circle"], "inner", spread_by=["node"])
        .join(texts.select("node", "text"), "node")
        .withColumns(
            {
                "own": slice_id,
                "other": F.explode(F.sequence(F.lit(0), n_paired_slices - 1)),
            }
        )
        .groupBy("circle", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list(member).alias("tile"))
        .filter(F.size("tile") > 1)
        .select("tile")
    )


def _find_edges_in_tiles(
    tiles: pa.ListArray, config: MinHashConfig
) -> Iterator[np.ndarray]:
    """Yield each tile's verified edges. `side` is -1 or 1 for its slices, or 0 for a self-join."""
    members = tiles.flatten()
    shingle_sets = config.sets_of(members.field("text"))
    labels = members.field("label").to_numpy()
    sides = members.field("side").to_numpy()
    yield np.zeros((2, 0), np.int64)
    for rows in Ragged.from_lengths(
        np.arange(len(shingle_sets)), tiles.value_lengths().to_numpy()
    ).rows():
        left_rows = rows[sides[rows] <= 0]
        right_rows = rows[sides[rows] >= 0]
        if len(left_rows) and len(right_rows):
            left = shingle_sets.take(left_rows)
            right = shingle_sets.take(right_rows)
            overlap = one_permutation.compute_intersection_sizes(left, right)
            is_match = 100 * overlap >= config.percent * (
                left.lengths[:, None] + right.lengths - overlap
            )
            yield one_permutation.build_spanning_edges(
                is_match, labels[left_rows], labels[right_rows]
            )
