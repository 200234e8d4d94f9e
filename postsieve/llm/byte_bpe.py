"""Byte-level BPE encoding with a lazily built transducer, and streaming decoding.

All three operators return one row per input row, regardless of `doc_id`, and never shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from postsieve.llm.blocks import Columns, map_column
from postsieve.llm.documents import sanitized_text
from postsieve.llm.kernels.pieces import PieceCache, split_chunks
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.kernels.transducer import Transducer
from postsieve.llm.kernels.utf8 import IncrementalUtf8Decoder
from postsieve.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from postsieve.llm.worker_state import worker_cache

# Token ids decoded per batch, so that working memory does not grow with text length.
DECODE_STEP = 4096


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text and return `doc_id` and `ids`, matching tiktoken without special tokens.

    Null or empty texts produce no tokens, and texts are never truncated. `doc_id` is passed through
    unchanged. Other columns are ignored, and empty input returns no rows.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": _get_codec(vocabulary).encode(texts).to_lists()}

    return map_column(
        docs.select("doc_id", sanitized_text()), "text", encode_batch, "ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return {"text": _get_codec(vocabulary).decode(Ragged.from_arrow(ids))}

    non_null_ids = F.transform(
        F.coalesce("ids", F.array()), lambda token: F.coalesce(token, F.lit(-1))
    )
    return map_column(
        encoded.select("doc_id", non_null_ids.alias("ids")),
        "ids",
        decode_batch,
        "text string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `packed_ids` and `decoded`.

    Token ids are packed as little-endian uint32. A null text produces no tokens and decodes to an
    empty string. Other edge cases are handled as in `encode`.
    """

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        packed = ids.with_values(ids.values.astype("<u4")).to_binary()
        return {"packed_ids": packed, "decoded": codec.decode(ids)}

    texts = docs.select("doc_id", sanitized_text())
    return map_column(
        texts, "text", round_trip_batch, "packed_ids binary, decoded string"
    )


class Codec:
    """Encoder and decoder for a `.tiktoken` vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._transducer = Transducer(ranks)
        self._chunks = PieceCache(self._encode_chunks)
        self._find_pieces = regex.compile(SPLIT_PATTERN).findall
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        return self._chunks.apply(split_chunks(Ragged.from_arrow(texts)))

    def decode(self, ids: Ragged) -> list[str]:
        texts = []
        for row in ids.rows():
            id_batches = (
                row[start : start + DECODE_STEP]
                for start in range(0, len(row), DECODE_STEP)
            )
            texts.append("".join(self.decode_stream(id_batches)))
        return texts

    def decode_stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each batch of token ids, then flush any buffered bytes."""
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._spellings) - 1
        for ids in id_batches:
            clamped_ids = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), unknown_id
            )
            yield decoder.feed(
                self._spellings.take(clamped_ids).buffers()[2].to_pybytes()
            )
        yield decoder.close()

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        encoded = []
        for chunk in chunks:
            ids: list[int] = []
            for piece in self._pieces(chunk):
                ids += self._transducer.encode(piece.encode())
            encoded.append(ids)
        return Ragged.from_lists(encoded)

    def _pieces(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk, using `regex` where it is safe.

        `regex` is faster, but classifies some characters as letters that tiktoken does not.
        """
        if chunk.isascii() or chunk.lstrip().isprintable():
            return self._find_pieces(chunk)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(chunk)]


@worker_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the worker's cached codec, so compiled transitions are reused across tasks."""
    return Codec(vocabulary)
