"""BPE token counting by rank-synchronous merging, without building token id lists."""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, map_column
from postsieve.llm.documents import sanitized_text
from postsieve.llm.kernels.array_merging import MergeTable
from postsieve.llm.kernels.pieces import PieceCache, Pieces, split_chunks
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.vocabulary import Vocabulary
from postsieve.llm.worker_state import worker_cache

_UNSUPPORTED_MODEL = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
)
_UNSUPPORTED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Count BPE tokens, returning `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each row.

    Counts match the `tokenizers` library for a `.json` file and SentencePiece for a `.model` file,
    with no special tokens added. A special token inside a text counts as one token for `tokenizers`
    and as plain text for SentencePiece. Null and empty texts have zero tokens. Ids may be null or
    duplicated, texts may have any length, and no shuffle is needed. Other columns are ignored, and
    empty input returns no rows.
    """

    def count_batch(texts: pa.Array) -> Columns:
        counter, cache = _get_counter(vocabulary)
        counts = cache.apply(counter.chunks(texts))
        return {"n_bytes": Ragged.from_arrow(texts).lengths, "n_tokens": counts.sums()}

    texts = docs.select("doc_id", sanitized_text())
    token_counts = map_column(texts, "text", count_batch, "n_bytes long, n_tokens long")
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


class TokenizersCounter:
    """Counts tokens, using `tokenizers` to normalise and pre-tokenize and `MergeTable` to merge."""

    def __init__(self, vocabulary: Vocabulary):
        config = json.loads(vocabulary.content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(name) for name in (*_UNSUPPORTED_MODEL, "ignore_merges")
        ]
        unsupported += [
            token[name] for token in added_tokens for name in _UNSUPPORTED_TOKEN
        ]
        if model["type"] != "BPE" or not config["pre_tokenizer"] or any(unsupported):
            raise ValueError(f"{vocabulary.name} is not a plain BPE vocabulary")

        tokenizer = vocabulary.tokenizer()
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._around_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self._inner = _symbols(ids, "")
        self._final = _symbols(ids, suffix)

    def chunks(self, texts: pa.Array) -> Pieces:
        return split_chunks(Ragged.from_arrow(texts))

    def __call__(self, chunks: list[str]) -> Ragged:
        """Return the token count of each chunk."""
        words, offsets, special_counts = [], [0], []
        for chunk in chunks:
            parts = self._around_specials(chunk)
            for part in parts:
                words += [word for word, _ in self._cut(self._normalise(part))]
            offsets.append(len(words))
            special_counts.append(len(parts) - 1)
        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        tokens_per_word = self._table.count_survivors(self._spelled(encoded.dictionary))
        counts = (
            Ragged(
                tokens_per_word[encoded.indices.to_numpy()], np.array(offsets)
            ).sums()
            + special_counts
        )
        return Ragged(counts.astype(np.int32), np.arange(len(chunks) + 1))

    def _spelled(self, words: pa.Array) -> Ragged:
        """Map words to initial BPE symbols, skipping unknown characters as `tokenizers` does."""
        chars = _code_points(words.to_pylist())
        symbols = self._inner.take(chars.values, mode="clip")
        last_indices = chars.offsets[1:] - 1
        symbols[last_indices] = self._final.take(
            chars.values[last_indices], mode="clip"
        )
        return Ragged.from_lengths(symbols[symbols >= 0], chars.count(symbols >= 0))


class SentencePieceCounter:
    """Counts tokens using a SentencePiece BPE model with byte fallback.

    These models have no merge list. Two pieces merge if their concatenation is in the vocabulary,
    highest score first.
    """

    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.processor()
        reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        ids = {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
        scores = {
            piece: model.get_score(i) for piece, i in ids.items() if len(piece) > 1
        }
        # Unigram models have fractional scores, and user-defined pieces all score 0.
        if (
            not model.is_byte(model.piece_to_id("<0x00>"))
            or not all(score.is_integer() for score in scores.values())
            or list(scores.values()).count(0) > 1
            or any(
                model.is_unused(i) or _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
                for piece, i in ids.items()
            )
        ):
            raise ValueError(
                f"{vocabulary.name} is not a plain BPE model with byte fallback"
            )

        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        pairs = [(a, b) for a, b in splits if a in ids and b in ids]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self._table = MergeTable(merges, [-scores[a + b] for a, b in pairs])
        self._normalise = model.normalize
        self._symbols = _symbols(ids)
        self._raw_byte = len(model)

    def chunks(self, texts: pa.Array) -> Pieces:
        normalised = pa.array(
            map(self._normalise, texts.to_pylist()), pa.large_string()
        )
        return split_chunks(Ragged.from_arrow(normalised), _SPACE_MARKER.__eq__)

    def __call__(self, chunks: list[str]) -> Ragged:
        """Return the token count of each chunk. Unknown characters use one token per UTF-8 byte."""
        chars = _code_points(chunks)
        symbols = self._symbols.take(chars.values, mode="clip")
        continuation_bytes = np.digitize(chars.values, [0x80, 0x800, 0x10000]) * (
            symbols < 0
        )
        sequences = chars.with_values(np.where(symbols < 0, self._raw_byte, symbols))
        counts = (
            self._table.count_survivors(sequences)
            + chars.with_values(continuation_bytes).sums()
        )
        return Ragged(counts.astype(np.int32), np.arange(len(chunks) + 1))


def _code_points(strings: list[str]) -> Ragged:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(code_points, np.fromiter(map(len, strings), np.int64))


def _symbols(ids: dict[str, int], suffix: str = "") -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus `suffix`.

    Unknown characters map to -1, as does the last entry, which catches clipped lookups.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in ids.items()
        if token[1:] == suffix
    }
    table = np.full(max(char_ids) + 2, -1)
    table[list(char_ids)] = list(char_ids.values())
    return table


@worker_cache(maxsize=1)
def _get_counter(
    vocabulary: Vocabulary,
) -> tuple[TokenizersCounter | SentencePieceCounter, PieceCache]:
    counter = (
        SentencePieceCounter
        if vocabulary.name.endswith(".model")
        else TokenizersCounter
    )(vocabulary)
    return counter, PieceCache(counter)
