"""Vocabulary files for public tokenizers, read on the driver and serialized with each task."""

import base64
import codecs
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import compress
from pathlib import Path
from string import ascii_letters, whitespace
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from postsieve.llm.kernels.pieces import (
    PLAIN_LETTERS,
    PLAIN_PUNCTUATION,
    PieceCache,
    split_chunks,
    split_pre_tokens,
)
from postsieve.llm.kernels.ragged import Ragged, lengths_to_offsets
from postsieve.llm.worker_state import worker_cache

MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-to-Unicode mapping of byte-level tokenizers: printable bytes map to their Latin-1 characters,
# the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(0x100)
)

# The same mapping with spaces preserved, to delimit the words batched into one tokenizer call.
_SPACED_ALPHABET = _BYTE_ALPHABET.replace(_BYTE_ALPHABET[ord(" ")], " ")
_WORDS_PER_CALL = 32
_TEXTS_PER_CALL = 256

_PROBE_CHUNKS = (
    "It's",
    " one",
    " of",
    " the",
    "  12",
    " 345,",
    "\n\nor",
    " so.",
    "\n (é)",
    " ",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: Hugging Face `.json`, SentencePiece `.model` or `.tiktoken` ranks."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, base_dir: str | None = None) -> Self:
        """Read a file, resolving relative paths against `base_dir` (default: `TOKENIZER_DIR`)."""
        path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(path.name, path.read_bytes())

    def ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer without padding or truncation. It must not merge across words."""
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        texts = ("".join(_PROBE_CHUNKS), *_PROBE_CHUNKS)
        text_ids, *chunk_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        if text_ids != [token for ids in chunk_ids for token in ids]:
            raise ValueError(
                f"{self.name} does not tokenize the words of a text independently"
            )
        return tokenizer


@worker_cache(maxsize=2)
def library_encoder(vocabulary: Vocabulary) -> PieceCache:
    """Return a piece encoder backed by the vocabulary's own library, cached per worker."""
    if vocabulary.name.endswith(".model"):
        processor = vocabulary.processor()
        return PieceCache(
            lambda pieces: Ragged.from_lists(processor.encode(pieces, num_threads=1))
        )
    if vocabulary.name.endswith(".tiktoken"):
        encode = tiktoken.Encoding(
            vocabulary.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks(),
            special_tokens={},
        ).encode_ordinary
        return PieceCache(
            lambda pieces: Ragged.from_lists([encode(piece) for piece in pieces])
        )

    return PieceCache(partial(_encode_pieces, vocabulary.tokenizer()))


@worker_cache(maxsize=1)
def text_encoder(vocabulary: Vocabulary) -> Callable[[Ragged], Ragged]:
    """Return a full-text encoder matching the library's ids for a `.json` or `.tiktoken` file.

    The library spends 75% of its time on normalisation and pre-tokenization. For tokenizers that
    ignore case and whitespace, plain words are therefore split with vectorized operations and sent
    directly to the model in batches. Each is encoded once, regardless of case or punctuation.
    """
    if vocabulary.name.endswith(".json") and (
        encoder := _build_pre_token_encoder(vocabulary.tokenizer())
    ):
        return lambda texts: encoder.apply(split_pre_tokens(texts))
    return lambda texts: library_encoder(vocabulary).apply(split_chunks(texts))


@worker_cache(maxsize=4)
def byte_fallbacks(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the token ids used as byte fallbacks for out-of-vocabulary characters."""
    if vocabulary.name.endswith(".model"):
        processor = vocabulary.processor()
        ids = range(processor.get_piece_size())
        return np.array(
            [processor.is_byte(token) or processor.is_unknown(token) for token in ids]
        )
    if vocabulary.name.endswith(".tiktoken"):
        decoded = {
            rank: token.decode(errors="replace")
            for token, rank in vocabulary.ranks().items()
        }
    else:
        tokenizer = vocabulary.tokenizer()
        decoded = {
            token: tokenizer.decode([token]) for token in tokenizer.get_vocab().values()
        }
    return np.array(
        ["�" in decoded.get(token, "") for token in range(max(decoded) + 1)]
    )


def _iter_batches(pieces: list[str], batch_size: int) -> Iterator[list[str]]:
    return (
        pieces[start : start + batch_size]
        for start in range(0, len(pieces), batch_size)
    )


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> Ragged:
    # Spark allocates one core per task, so disable the library's own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    encoded = map(encode, _iter_batches(pieces, _TEXTS_PER_CALL))
    return Ragged.from_lists([encoding.ids for batch in encoded for encoding in batch])


def _build_pre_token_encoder(tokenizer: Tokenizer) -> PieceCache | None:
    """Build an encoder for `split_pre_tokens`; return None if a probe text encodes differently."""
    model_only = Tokenizer(tokenizer.model)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", "")
    model_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    vocab = model_only.get_vocab()
    token_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    token_lengths[list(vocab.values())] = [
        len(token.removesuffix(suffix or "")) for token in vocab
    ]

    def encode_words(words: list[str]) -> Ragged:
        """Encode words in batches, recovering word boundaries from token byte lengths."""
        lines = (
            " ".join(batch).encode() for batch in _iter_batches(words, _WORDS_PER_CALL)
        )
        mapped_lines = [
            codecs.charmap_decode(line, "strict", _SPACED_ALPHABET)[0] for line in lines
        ]
        ids = _encode_pieces(model_only, mapped_lines).values
        byte_offsets = lengths_to_offsets(
            np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids])[:-1], byte_offsets
        )
        return Ragged(ids[: token_offsets[-1]], token_offsets)

    def encode_pre_tokens(pieces: list[str]) -> Ragged:
        is_plain = np.fromiter(
            map(PLAIN_LETTERS.issuperset, pieces), np.bool_, len(pieces)
        )
        plain, non_plain = (
            list(compress(pieces, mask.tolist())) for mask in (is_plain, ~is_plain)
        )
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return (
            encode_words(plain)
            .followed_by(_encode_pieces(tokenizer, non_plain))
            .take(indices)
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    parts = [
        *added_tokens,
        *PLAIN_LETTERS,
        *PLAIN_PUNCTUATION,
        PLAIN_PUNCTUATION,
        *whitespace,
        3 * ascii_letters,
    ]
    encoder = PieceCache(encode_pre_tokens)
    probe = " ".join(f"{part}The{part}s{part}{part}" for part in parts)
    ids = encoder.apply(
        split_pre_tokens(Ragged.from_arrow(pa.array([probe])))
    ).values.tolist()
    return (
        encoder
        if ids == tokenizer.encode(probe, add_special_tokens=False).ids
        else None
    )
