"""Test token encoding, counting and storage against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from postsieve.llm import byte_bpe, queries, token_counts, token_shards
from postsieve.llm.kernels.array_merging import MergeTable
from postsieve.llm.kernels.grammar import compress
from postsieve.llm.kernels.pieces import PLAIN_LETTERS, PieceCache, split_chunks
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.kernels.transducer import Transducer
from postsieve.llm.kernels.utf8 import IncrementalUtf8Decoder
from postsieve.llm.vocabulary import SPLIT_PATTERN, Vocabulary, text_encoder
from tests.helpers import bag, table, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, edge_case_rows, prose

PIECE_VOCABULARY = "piece_bpe_32k.model"
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\x1c\xa0'stlé́Σ1.<|>日🌱") | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def byte_vocabulary():
    return Vocabulary.read(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def word_vocabulary():
    return Vocabulary.read(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def codec(byte_vocabulary):
    return byte_bpe.Codec(byte_vocabulary)


@pytest.fixture(scope="module")
def byte_ids(byte_vocabulary):
    encode = make_tiktoken_encoder(byte_vocabulary.ranks())
    return lambda text: encode(text or "")


@pytest.fixture(scope="module")
def word_ids(word_vocabulary):
    tokenizer = Tokenizer.from_buffer(word_vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def counter_and_library(request):
    vocabulary = Vocabulary.read(request.param)
    return (
        PieceCache(token_counts.TokenizersCounter(vocabulary), max_bytes=2000),
        vocabulary.tokenizer(),
    )


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=150)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, byte_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [byte_ids(text) for text in texts]
    assert codec.decode(ids) == texts


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_state_eviction(seed):
    rng = random.Random(seed)
    tokens = [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)]
    ranks = {
        token: rank
        for rank, token in enumerate(dict.fromkeys([b"a", b"b", b"c", *tokens]))
    }
    transducer = Transducer(ranks, max_transitions=50)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    for _ in range(40):
        piece = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(piece.encode()) == tiktoken_encode(piece)


def test_lookahead_is_bounded_for_very_long_word(byte_vocabulary, byte_ids):
    word = "".join(filter(str.isalpha, prose(5, 2000)))
    transducer = Transducer(byte_vocabulary.ranks())
    assert transducer.encode(word.encode()) == byte_ids(word)
    assert transducer.longest_lookahead < 32


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_incremental_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder, chunks = IncrementalUtf8Decoder(), [bytes(chunk) for chunk in chunks]
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(codec, byte_vocabulary):
    ranks = byte_vocabulary.ranks()
    token_batches = [[ranks[bytes([byte])]] for byte in "a🌱".encode()]
    assert list(codec.decode_stream(token_batches)) == ["a", "", "", "", "🌱", ""]


def test_edge_case_rows_round_trip(spark, byte_vocabulary, byte_ids):
    encoded = byte_bpe.encode(make_documents(spark, edge_case_rows()), byte_vocabulary)
    assert values(encoded) == [
        (doc_id, byte_ids(text)) for doc_id, text in edge_case_rows()
    ]
    decoded = byte_bpe.decode(encoded, byte_vocabulary)
    assert values(decoded) == [
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    ]


def test_invalid_utf8_bytes_are_replaced(spark, byte_vocabulary):
    # Synthetic test data with deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF20C3' AS string) AS text")
    assert values(byte_bpe.round_trip(docs, byte_vocabulary), "decoded") == [
        "a\ufffd \ufffd"
    ]


def test_unknown_and_null_ids_decode_to_replacement_characters(
    spark, byte_vocabulary, byte_ids
):
    rows = [(1, None), (2, [*byte_ids("ok"), None, -5, 10**6])]
    decoded = byte_bpe.decode(
        table(spark, "doc_id long, ids array<int>", rows), byte_vocabulary
    )
    assert values(decoded) == [(1, ""), (2, "ok" + "�" * 3)]


@settings(max_examples=100)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
        min_size=1,
        max_size=5,
    )
)
def test_token_counts_match_tokenizers_library(counter_and_library, texts):
    counter, tokenizer = counter_and_library
    counts = counter.apply(split_chunks(Ragged.from_arrow(pa.array(texts)))).sums()
    assert counts.tolist() == [len(tokenizer.encode(text).ids) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_vectorized_merging_matches_sequential_bpe_for_any_rank_order(seed):
    rng = random.Random(seed)
    ids = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        if (pair := tuple(rng.choices(list(ids)[:6], k=2))) not in merges:
            merges.append(pair)
            ids.setdefault("".join(pair), len(ids))
    if seed % 2:
        rng.shuffle(merges)
    words = ["".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(60)]
    merge_table = MergeTable([(ids[a], ids[b], ids[a + b]) for a, b in merges])
    counts = merge_table.count_survivors(
        Ragged.from_lists([[ids[c] for c in word] for word in words])
    )
    reference_bpe = models.BPE(ids, merges)
    assert counts.tolist() == [len(reference_bpe.tokenize(word)) for word in words]


@pytest.fixture(scope="module")
def piece_counter_and_library():
    vocabulary = Vocabulary.read(PIECE_VOCABULARY)
    return token_counts.SentencePieceCounter(vocabulary), vocabulary.processor()


@settings(max_examples=200)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(" ▁\r;=-ab<s>"), min_size=1, max_size=5)
)
def test_token_counts_match_sentencepiece(piece_counter_and_library, texts):
    counter, processor = piece_counter_and_library
    counts = PieceCache(counter).apply(counter.chunks(pa.array(texts))).sums()
    assert counts.tolist() == [len(processor.encode(text)) for text in texts]


def test_count_tokens_matches_sentencepiece_on_edge_cases_and_sample_data(
    spark, sample_dir
):
    vocabulary = Vocabulary.read(PIECE_VOCABULARY)
    encode = vocabulary.processor().encode
    for docs in (
        make_documents(spark, edge_case_rows()),
        queries.read_table(spark, sample_dir, "documents"),
    ):
        rows = values(docs, "doc_id", "text")
        counts = bag(token_counts.count_tokens(docs, vocabulary), "doc_id", "n_tokens")
        assert counts == Counter(
            (doc_id, len(encode(text or ""))) for doc_id, text in rows
        )


def test_count_tokens_handles_edge_case_rows(spark, word_vocabulary, word_ids):
    counts_df = token_counts.count_tokens(
        make_documents(spark, edge_case_rows()), word_vocabulary, limit=1
    )
    assert values(counts_df) == [
        (
            doc_id,
            len((text or "").encode()),
            len(word_ids(text)),
            len(word_ids(text)) > 1,
        )
        for doc_id, text in edge_case_rows()
    ]


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [3] * 5001,
        [1, 2, 3] * 4000,
        [*range(70_000), *[5, 69_999, 8] * 500],
        [*range(99)] * 30,
    ],
    ids=["single", "run", "cycle", "wide", "copies"],
)
def test_compressed_grammar_expands_arbitrary_ranges(ids):
    grammar = compress(np.array(ids))
    rng = random.Random(1)
    assert (
        len(ids) == 1
        or len(grammar.sequence) + 2 * len(grammar.rules) < len(ids) - 1000
    )
    random_ranges = [sorted(rng.choices(range(len(ids) + 1), k=2)) for _ in range(30)]
    for start, stop in [(0, len(ids)), (0, 0), (len(ids), len(ids)), *random_ranges]:
        assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_vectorized_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(5)
    vocabulary = Vocabulary.read(name)
    fragments = [
        *"aZsTJ'.,-(\"<|1 \n\x0b\x1c\xa0\u030c\u0338İ",
        "ll",
        "RE",
        "<|endoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for choices in (
        fragments,
        [*fragments, *punctuation],
        [*sorted(PLAIN_LETTERS), *" " * 100],
    ):
        texts += [
            "".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(5000)
        ]
    encoded = text_encoder(vocabulary)(Ragged.from_arrow(pa.array(texts)))
    expected = Tokenizer.from_buffer(vocabulary.content).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in encoded.rows()] == [
        encoding.ids for encoding in expected
    ]


def test_shards_store_edge_case_rows_in_order_and_support_doc_id_lookup(
    spark, tmp_path, word_vocabulary, word_ids, as_if_large
):
    rows = [
        *edge_case_rows(),
        *((doc_id, prose(doc_id)) for doc_id in range(199, 99, -1)),
    ]
    path = str(tmp_path / "tokens")
    token_shards.write_shards(
        make_documents(spark, rows), path, word_vocabulary, 1, shard_bytes=5000
    )

    stored = values(token_shards.read_shards(spark, path).orderBy("start"))
    doc_ids, offsets, contents = zip(*stored)
    assert Counter(zip(doc_ids, contents)) == Counter(
        (doc_id, pack_token_ids([*word_ids(text), 1])) for doc_id, text in rows
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(offsets) == [
        0,
        *accumulate(len(content) // 4 for content in contents[:-1]),
    ]

    selected = values(
        token_shards.read_shards(spark, path, [150, 3, 999]).orderBy("start")
    )
    assert selected == [row for row in stored if row[0] in (3, 150)]
    with pytest.raises(AnalysisException, match="already exists"):
        token_shards.write_shards(make_documents(spark, rows), path, word_vocabulary, 1)


def test_empty_input_returns_no_rows(spark, tmp_path, byte_vocabulary, word_vocabulary):
    empty_df = make_documents(spark, [])
    token_shards.write_shards(empty_df, str(tmp_path), word_vocabulary, 1)
    assert values(token_shards.read_shards(spark, str(tmp_path))) == []
    assert values(byte_bpe.round_trip(empty_df, byte_vocabulary)) == []
    assert values(token_counts.count_tokens(empty_df, word_vocabulary)) == []


def test_builtin_queries_match_reference_tokenizers(
    spark, sample_dir, byte_ids, word_ids
):
    docs = sorted(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    digests, counts, checksums, offset = [], [], [], 0
    for doc_id, text in docs:
        byte_tokens, word_tokens, data = byte_ids(text), word_ids(text), text.encode()
        hashes = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(byte_tokens), data)
        )
        digests.append((doc_id, len(byte_tokens), *hashes))
        counts.append((doc_id, len(data), len(word_tokens), len(word_tokens) > 2048))
        checksums.append(
            (
                doc_id,
                offset,
                len(word_tokens) + 1,
                zlib.crc32(pack_token_ids([*word_tokens, 1])),
            )
        )
        offset += len(word_tokens) + 1
    assert bag(queries.byte_bpe_digests(spark, sample_dir)) == Counter(digests)
    assert bag(queries.document_token_counts(spark, sample_dir)) == Counter(counts)
    assert bag(queries.token_shard_checksums(spark, sample_dir)) == Counter(checksums)
