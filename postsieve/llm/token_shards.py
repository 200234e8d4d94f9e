"""Token id storage using Re-Pair grammar compression, with random access to each document.

A dataset is a directory of two Parquet tables, so Spark can commit it safely on any file system.

`shards` has one row per shard, a run of consecutive documents. Its binary columns are arrays of
little-endian unsigned integers, as described in `kernels.grammar.Grammar`: `rules` and `sequence`
use `symbol_bytes` bytes per symbol, and `alphabet`, `expansion_lengths` and `samples` use four.
`doc_ids` and `doc_lengths` list its documents. `part` is the Spark partition it was written from,
and `part_offset` is the number of tokens that precede it in that partition.

`parts` has one row per partition. `part_start` is the number of tokens in all earlier partitions.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, split_batches, map_batches
from postsieve.llm.documents import sanitized_text
from postsieve.llm.kernels.grammar import Grammar, compress
from postsieve.llm.kernels.ragged import Ragged, lengths_to_offsets
from postsieve.llm.vocabulary import Vocabulary, text_encoder

SHARD_SCHEMA = """
    part int, part_offset long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_lengths array<int>, symbol_bytes int,
    alphabet binary, rules binary, expansion_lengths binary, sequence binary, samples binary
"""

# Shard rows are large, so check the Parquet page size after every row and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    shard_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append `eos_id`, and write shards to a new directory in `doc_id` order.

    Each shard covers about `shard_bytes` of text. Null and empty texts encode to just `eos_id`.
    Every row is written: null ids sort last, and ties are broken by a hash of the text. Texts
    larger than a shard are not split or truncated, other columns are ignored, and empty input
    produces a dataset with no shards. The texts are shuffled once.
    """
    if vocabulary.name.endswith(".model"):
        raise ValueError("shards need a .json or .tiktoken vocabulary")

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        part_offset = 0
        for block in split_batches(batches, "text", shard_bytes):
            token_ids = text_encoder(vocabulary)(Ragged.from_arrow(block["text"]))
            ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_id)
            shard = {
                "part": block["part"][0].as_py(),
                "part_offset": part_offset,
                "n_tokens": len(ids_with_eos),
                "first_doc_id": pc.min(block["doc_id"]).as_py(),
                "last_doc_id": pc.max(block["doc_id"]).as_py(),
                "doc_ids": block["doc_id"].to_pylist(),
                "doc_lengths": (token_ids.lengths + 1).tolist(),
                **_serialize_grammar(compress(ids_with_eos)),
            }
            yield {name: [value] for name, value in shard.items()}
            part_offset += len(ids_with_eos)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(
        ordered.withColumn("part", F.spark_partition_id()), encode_shards, SHARD_SCHEMA
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        _read_raw_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_shards(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` and `packed_ids` (little-endian uint32) for all or selected documents.

    `start` is the document's global token offset. If `doc_ids` is given, shards without those
    documents are skipped, and only the requested documents are decompressed.
    """
    shards = _read_raw_shards(spark, path)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        shards = shards.filter(
            (F.col("first_doc_id") <= max(requested_ids, default=0))
            & (F.col("last_doc_id") >= min(requested_ids, default=0))
            & F.exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids))
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield from _decompress_documents(shard, requested_ids)

    # Small enough to broadcast: one row per written partition.
    parts = F.broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    )
    schema = "doc_id long, start long, packed_ids binary"
    return map_batches(shards.join(parts, "part"), decode_shards, schema)


def _read_raw_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _get_field_dtypes(symbol_bytes: int) -> dict[str, str]:
    symbol_dtypes = dict.fromkeys(("rules", "sequence"), f"<u{symbol_bytes}")
    return symbol_dtypes | dict.fromkeys(
        ("alphabet", "expansion_lengths", "samples"), "<u4"
    )


def _serialize_grammar(grammar: Grammar) -> Columns:
    itemsize = grammar.sequence.itemsize
    arrays = {
        name: getattr(grammar, name).astype(dtype)
        for name, dtype in _get_field_dtypes(itemsize).items()
    }
    return {"symbol_bytes": itemsize} | {
        name: array.tobytes() for name, array in arrays.items()
    }


def _deserialize_grammar(shard: pa.StructScalar) -> Grammar:
    dtypes = _get_field_dtypes(shard["symbol_bytes"].as_py())
    arrays = {
        name: np.frombuffer(shard[name].as_py(), dtype)
        for name, dtype in dtypes.items()
    }
    return Grammar(**arrays | {"rules": arrays["rules"].reshape(-1, 2)})


def _decompress_documents(
    shard: pa.StructScalar, requested_ids: list[int] | None
) -> Iterator[Columns]:
    grammar = _deserialize_grammar(shard)
    doc_ids = shard["doc_ids"].values
    offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())
    shard_start = shard["part_start"].as_py() + shard["part_offset"].as_py()
    row_ranges = [(0, len(doc_ids))]
    if requested_ids is not None:
        matched_rows = pc.indices_nonzero(
            pc.is_in(doc_ids, pa.array(requested_ids, pa.int64()))
        ).to_pylist()
        row_ranges = [(row, row + 1) for row in matched_rows]
    for start, stop in row_ranges:
        token_ids = grammar.expand(offsets[start], offsets[stop])
        yield {
            "doc_id": doc_ids[start:stop],
            "start": shard_start + offsets[start:stop],
            "packed_ids": Ragged(
                token_ids, offsets[start : stop + 1] - offsets[start]
            ).to_binary(),
        }
