"""Inverted multi-index over labelled embeddings, with exact batch search.

The index is a table that records each row's cell. A search hash-partitions the rows into stripes
and the queries into blocks by id, so frequent labels, cells or duplicate vectors cannot cause skew.
Each task holds one query block in memory and scans one stripe; only the top rows per query are
shuffled afterwards. Before scoring, duplicate vectors are pruned to those that can win a tie-break.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, map_batches, map_column
from postsieve.llm.kernels.multi_index import (
    NO_LIMIT,
    CellIndex,
    Codebooks,
    Rows,
    WindowSearch,
    select_retrievable_rows,
)
from postsieve.llm.kernels.ragged import Ragged, concat_ranges
from postsieve.llm.training import bounded_sample
from postsieve.operators.ranking import first_per_group, top_per_group
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize, materialize_with_metrics

# Per-task size limits, in 8-byte values: queries and results in memory, index rows buffered at a
# time, and total index rows scanned.
BLOCK_NUMBERS = 1 << 24
HELD_NUMBERS = 1 << 22
STRIPE_NUMBERS = 1 << 26
# Number of queries that traverse the cells together.
_TARGET_GROUP_SIZE = 512


@dataclass(frozen=True)
class _VectorLayout:
    """Vector storage format: `width` integers of one dtype, with shorter vectors zero-padded."""

    width: int
    largest: int

    def pack(self, vectors: pa.Array) -> np.ndarray:
        return _to_padded_matrix(vectors, self.width, 0).astype(self._stored_type())

    def rows(self, batch: pa.RecordBatch) -> Rows:
        """Unpack a batch, using float64 for speed when it is exact (all sums below 2 ** 53)."""
        dtype = np.float64 if self.width * self.largest**2 < 2**53 else np.int64
        packed = Ragged.from_arrow(batch["packed"]).values.view(self._stored_type())
        vectors = packed.reshape(-1, self.width).astype(dtype)
        return Rows(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors)

    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(-1 - self.largest).newbyteorder("<")


@dataclass(frozen=True)
class VectorIndex:
    """Searchable index of quantized embeddings.

    `rows` has `vec_id`, `label`, the `packed` vector, and `codes` and `distances` for its halves.
    """

    rows: DataFrame
    n_rows: int
    books: Codebooks
    packing: _VectorLayout

    def search(self, queries: DataFrame, depth: int, same_label: bool) -> DataFrame:
        """Return the exact top `depth` rows per query and score window, breaking ties by lowest id.

        `queries` are rows of this index with two extra arrays, `lows` and `highs`, holding the
        inclusive score bounds of each window. The result has `query_id`, `window` (0-based), `rank`
        (1-based), `vec_id` and `score`. Self-matches are excluded. Matches must share the query's
        label if `same_label` is true, and must have a different label otherwise.
        """
        queries, metrics = materialize_with_metrics(
            queries.select("vec_id", "label", "packed", "lows", "highs"),
            "queries",
            n_queries=F.count("*"),
            n_windows=F.max(F.size("lows")),
        )
        codebooks = self.books
        layout = self.packing
        n_windows = max(metrics["n_windows"] or 0, 1)

        def create_searches(batch: pa.RecordBatch) -> Iterator[WindowSearch]:
            for start in range(0, len(batch), _TARGET_GROUP_SIZE):
                query_group = batch.slice(start, _TARGET_GROUP_SIZE)
                lows = _to_padded_matrix(query_group["lows"], n_windows, NO_LIMIT)
                highs = _to_padded_matrix(query_group["highs"], n_windows, -NO_LIMIT)
                yield WindowSearch(
                    layout.rows(query_group), lows, highs, depth, same_label
                )

        def build_cell_index(batch: pa.RecordBatch) -> CellIndex:
            codes = _pairs(batch["codes"])
            distances = _pairs(batch["distances"])
            selected = select_retrievable_rows(
                rows := layout.rows(batch), distances, depth
            )
            return CellIndex(
                codebooks,
                rows.take(selected),
                codes[:, selected],
                distances[:, selected],
            )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            searches = []
            for batch in _coalesce_batches(batches, HELD_NUMBERS // layout.width):
                searches += create_searches(batch.filter(pc.is_valid(batch["lows"])))
                if len(rows := batch.filter(pc.is_null(batch["lows"]))):
                    cell_index = build_cell_index(rows)
                    for search in searches:
                        search.scan(cell_index)
            for search in searches:
                yield dict(
                    zip(("query_id", "window", "vec_id", "score"), search.found())
                )

        n_values = metrics["n_queries"] * (layout.width + 2 * n_windows * (depth + 1))
        partitioned = self._dealt(
            queries, n_blocks=max(math.ceil(n_values / BLOCK_NUMBERS), 1)
        )
        hits = map_batches(
            partitioned,
            search_partition,
            "query_id long, window int, vec_id long, score long",
        )
        order = [F.desc("score"), "vec_id"]
        return top_per_group(hits, ["query_id", "window"], order, depth, "rank")

    def _dealt(self, queries: DataFrame, n_blocks: int) -> DataFrame:
        """Create one partition per (block, stripe) pair, with queries sorted before index rows."""
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        min_stripes = self.n_rows * self.packing.width / STRIPE_NUMBERS
        n_stripes = math.ceil(max(min_stripes, parallelism / n_blocks))

        def replicate(
            df: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
        ) -> DataFrame:
            copy_id = F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
            return df.withColumns(
                {hash_col: F.pmod(F.xxhash64("vec_id"), n_buckets), copy_col: copy_id}
            )

        combined = union_by_name(
            replicate(queries, "block", n_blocks, "stripe", n_stripes),
            replicate(self.rows, "stripe", n_stripes, "block", n_blocks),
        )
        partition_id = (F.col("block") * n_stripes + F.col("stripe")).cast("int")
        partitioned = combined.repartitionById(n_blocks * n_stripes, partition_id)
        return partitioned.sortWithinPartitions(F.isnull("lows")).drop(
            "block", "stripe"
        )


def build_index(
    embeddings: DataFrame,
    scale: int = 256,
    codebook_size: int = 16,
    max_sample: int = 4096,
) -> VectorIndex:
    """Index the valid (`vec_id`, `label`, `embedding`) rows, quantized as `floor(scale * x)`.

    The two codebooks, of `codebook_size` codewords each, are fitted on at most `max_sample` rows.
    They affect how much a search can prune, but never its results.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or
    if its norm is large enough for scores to overflow 64 bits. Shorter vectors are zero-padded.
    Valid rows are deduplicated by id, keeping the first when ordered by label and then vector.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    rows = embeddings.filter(squared_norm_bound < 2.0**62).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(scaled, lambda component: F.floor(component)).alias("vector"),
    )
    rows, metrics = materialize_with_metrics(
        first_per_group(
            rows.dropna(subset=["vec_id", "label"]), ["vec_id"], ["label", "vector"]
        ),
        "vectors",
        n_rows=F.count("*"),
        width=F.max(F.size("vector")),
        largest=F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))),
    )
    layout = _VectorLayout(
        2 * math.ceil((metrics["width"] or 1) / 2), metrics["largest"] or 0
    )
    sample = bounded_sample(rows, F.xxhash64("vec_id"), max_sample).toArrow()["vector"]
    sample = (
        layout.pack(sample.combine_chunks())
        if len(sample)
        else np.zeros((1, layout.width))
    )
    codebooks = Codebooks.fit(sample, codebook_size)

    def encode(batch: pa.Array) -> Columns:
        vectors = layout.pack(batch)
        packed = Ragged(
            vectors.ravel(), np.arange(len(vectors) + 1) * layout.width
        ).to_binary()
        encoded = (
            pa.FixedSizeListArray.from_arrays(a.T.ravel(), 2)
            for a in codebooks.encode(vectors)
        )
        return {"packed": packed, **dict(zip(("codes", "distances"), encoded))}

    encoded_schema = "packed binary, codes array<int>, distances array<double>"
    indexed = materialize(map_column(rows, "vector", encode, encoded_schema), "index")
    return VectorIndex(indexed, metrics["n_rows"], codebooks, layout)


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: int) -> np.ndarray:
    rows = Ragged.from_arrow(lists)
    matrix = np.full(len(lists) * width, fill_value, np.int64)
    matrix[concat_ranges(np.arange(len(rows)) * width, rows.lengths)] = rows.values
    return matrix.reshape(-1, width)


def _pairs(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, 2).T


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least `n_rows` rows each; the last may be smaller."""
    buffer = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= n_rows):
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
