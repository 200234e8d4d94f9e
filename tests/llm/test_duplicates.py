"""Test near-duplicate detection and repeated-span removal against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from postsieve.llm import queries, repeated_spans, simhash
from postsieve.llm.kernels import golay
from postsieve.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.helpers import bag, table, values
from tests.llm.corpus import make_documents, edge_case_rows, prose


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def near_pairs(fingerprints, max_distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_single_bit_flips_decode_to_one_or_six_golay_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000, dtype=np.uint32)
    flip_masks = np.array([0, *(1 << bit for bit in range(23))], np.uint32)
    assert {
        len(set(row)) for row in golay.codeword_indices(words[:, None] ^ flip_masks)
    } == {1, 6}


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = np.array([random.Random(seed).getrandbits(64)], np.uint64)
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.array(
        [sum(c) for n in (1, 2, 3) for c in combinations(bits, n)], np.uint64
    )
    row_indices, keys = golay.generate_fuzzy_keys(original ^ flip_masks, 3)
    assert len(
        np.unique(row_indices[np.isin(keys, golay.generate_fuzzy_keys(original, 3)[1])])
    ) == len(flip_masks)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_bucket_slicing_preserves_connected_components(
    spark, monkeypatch, as_if_large, distance
):
    monkeypatch.setattr(simhash, "SLICE_SIZE", 4)
    rng, fingerprints = random.Random(distance), {0, -1}
    for _ in range(8):
        cluster = [rng.getrandbits(64)]
        for _ in range(25):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints |= {member - 2**63 for member in cluster}
    fingerprints_df = table(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    ).coalesce(2)
    edges = values(simhash.find_near_duplicate_edges(fingerprints_df, distance))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_simhash_groups_edge_case_rows_and_transitive_duplicates(spark):
    words, edited_texts = prose(9, 800).split(), []
    for step in range(25):
        words[31 * step] = "changed"
        edited_texts.append(" ".join(words))
    extra_texts = ["A  B", "a\tb", "É x y", "é x y", *edited_texts]
    rows = [
        *edge_case_rows(),
        (None, prose(2)),
        (None, prose(5)),
        *enumerate(extra_texts, start=100),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints, near_pairs(set(fingerprints)))
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    min_ids = {
        component: min(
            (n for n, fp in doc_fingerprints if fp in component and n is not None),
            default=None,
        )
        for component in components.values()
    }
    assert max(map(len, min_ids)) > 3

    docs_df = make_documents(spark, rows)
    actual = values(
        simhash.near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(
        (doc_id, fp, min_ids[components[fp]]) for doc_id, fp in doc_fingerprints
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and bag(
        deduplicated_df, "doc_id"
    ) == Counter(min_ids.values())


def without_repeats(
    rows: list[tuple[int, list[str]]], min_sentences: int, min_length: int
) -> list[tuple]:
    """Remove repeats by brute force, checking every sentence span, not just minimal ones."""
    seen, results = set(), []
    for doc_id, sentences in sorted(rows):
        removed = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span = "".join(sentences[start:stop]).replace(" ", "")
            if stop - start >= min_sentences and len(span) >= min_length:
                removed |= set(range(start, stop)) if span in seen else set()
                seen.add(span)
        text = "".join(
            f"{sentence} " for i, sentence in enumerate(sentences) if i not in removed
        )
        results.append((doc_id, len(removed), len(sentences), text))
    return results


@pytest.mark.parametrize(("least", "size"), [(2, 14), (3, 0)])
def test_minimal_span_removal_matches_brute_force(spark, as_if_large, least, size):
    rng = random.Random(size)
    sentence_pool = ["No.", "So it is!", "Why?", "It rained all day.", "Well, yes."]
    rows = [
        (doc_id, rng.choices(sentence_pool, k=rng.randrange(12)))
        for doc_id in range(40, -20, -1)
    ]
    docs_df = make_documents(
        spark,
        [
            (n, "".join(f"{sentence} " for sentence in sentences))
            for n, sentences in rows
        ],
    )
    result_df = remove_repeated_spans(docs_df, SpanRule(least, size, ".!?"))
    assert sorted(values(result_df)) == without_repeats(rows, least, size)


def clauses_of(text: str, max_words: int = 16) -> list[str]:
    """Split at punctuation and newlines, then before each `max_words` window's lowest-hash word."""
    chunks = []
    for clause in re.sub(r"""[.!?;:,]["')\]]?(?=\s)""", "\\g<0>\n", text).split("\n"):
        words = clause.split()
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        windows = (
            range(i, i + max_words) for i in range(1, len(words) - max_words + 1)
        )
        boundaries = sorted(
            {
                0,
                len(words),
                *(min(window, key=hashes.__getitem__) for window in windows),
            }
        )
        chunks += ["".join(words[start:stop]) for start, stop in pairwise(boundaries)]
    return chunks


def test_deduplication_queries_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    passages = [
        prose(seed, 48).replace(".", rng.choice([*".,;\n", ""])) for seed in range(12)
    ]
    texts = [
        " ".join(rng.choice(passages)[rng.randrange(150) :] for _ in range(3))
        for _ in range(40)
    ]
    texts += texts[:3]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = sorted(values(queries.span_deduplicated_texts(spark, str(tmp_path))))
    expected = without_repeats(list(enumerate(map(clauses_of, texts))), 2, 100)
    for (*counts, text), (*expected_counts, expected_text) in zip(
        actual, expected, strict=True
    ):
        assert counts == expected_counts and "".join(
            text.split()
        ) == expected_text.replace(" ", "")
    assert sorted(values(queries.simhash_duplicate_groups(spark, str(tmp_path)))) == [
        (doc_id, f"{reference_simhash(text):016x}", texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = prose(20, 56)
    chinese = "今天的天气非常好我们一起去公园散步吧。" * 2 + "好的！"
    rows = [
        (3, f"{prose(21)} And then {passage.replace('. ', '.  \n')} she left."),
        (1, f"{passage}\n{prose(22)}"),
        (2, f'Thank you. "Good night." {prose(23)}'),
        (4, f'Thank you. "Good night." {prose(24)}'),
        (5, chinese),
        (6, f"你好。{chinese}再见。"),
    ]
    expected = dict(rows) | {
        3: f"{prose(21)} And then {passage.partition('.')[0]}.  \nshe left.",
        6: "你好。再见。",
    }
    assert (
        dict(
            values(remove_repeated_spans(make_documents(spark, rows)), "doc_id", "text")
        )
        == expected
    )


def test_removes_repeated_clauses_within_long_sentence(spark):
    passage = prose(25, 56).lower().replace(".", ",").rstrip(",")
    first_clause, *_, last_clause = passage.split(", ")
    texts = [f"He said {passage} and left.", f"She wrote {passage} today."]
    result_df = remove_repeated_spans(make_documents(spark, texts)).orderBy("doc_id")
    assert values(result_df, "text") == [
        texts[0],
        f"She wrote {first_clause}, {last_clause} today.",
    ]


def test_detects_unpunctuated_passage_at_any_offset(spark):
    def make_unpunctuated(seed: int, n_words: int) -> str:
        return prose(seed, n_words).lower().replace(".", "")

    parts_by_doc = [
        (
            make_unpunctuated(1000 + n, 1 + n % 23),
            make_unpunctuated(n // 2, 51),
            make_unpunctuated(2000 + n, 9),
        )
        for n in range(200)
    ]
    texts = [" ".join(parts) for parts in parts_by_doc]
    actual = values(
        remove_repeated_spans(make_documents(spark, texts)).orderBy("doc_id"), "text"
    )
    assert actual[::2] == texts[::2]
    for text, (prefix, _, suffix) in zip(actual[1::2], parts_by_doc[1::2]):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.removeprefix(prefix).removesuffix(suffix).split()) <= 2 * 16

    unchunked_df = remove_repeated_spans(
        make_documents(spark, texts), SpanRule(max_words=None)
    )
    assert set(values(unchunked_df, "n_removed")) == {0}


@pytest.mark.parametrize("max_words", [1, 3, 16])
def test_long_sentence_chunking_matches_reference(max_words):
    rng, expected = random.Random(max_words), []
    texts = [rng.choices(["a", "bé", "日本", "dd", "e"], k=size) for size in range(60)]
    for words in filter(None, texts):
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        windows = (
            range(i, i + max_words) for i in range(1, len(words) - max_words + 1)
        )
        boundaries = sorted(
            {
                0,
                len(words),
                *(min(window, key=hashes.__getitem__) for window in windows),
            }
        )
        assert max(np.diff(boundaries)) <= max_words
        expected += [
            "".join(words[start:stop]).encode()
            for start, stop in zip(boundaries, boundaries[1:])
        ]
    actual = SpanRule(max_words=max_words).sentences(pa.array(map(" \xa0".join, texts)))
    assert actual.letters.to_binary().to_pylist() == expected


def test_deduplicates_spans_within_document_before_shuffle(spark):
    docs_df = make_documents(spark, ["again " * 50_000])
    spans_df = repeated_spans._extract_spans(
        docs_df.select("doc_id", "text"), SpanRule()
    )
    assert spans_df.count() <= 16
    assert len(values(remove_repeated_spans(docs_df), "text")[0]) < 200


def test_salts_skewed_spans_and_keeps_only_first_occurrence(spark):
    docs_df = make_documents(spark, [prose(26, 24)] * 3000)
    spans_df = repeated_spans._extract_spans(
        docs_df.select("doc_id", "text"), SpanRule()
    )
    assert max(bag(spans_df, "high", "low", "salt").values()) <= 2
    assert values(remove_repeated_spans(docs_df).filter("text != ''"), "doc_id") == [0]


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    rows = [*edge_case_rows(), (None, prose(2))]
    actual = bag(
        remove_repeated_spans(make_documents(spark, rows)),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual == Counter((doc_id, 0, text or "") for doc_id, text in rows)


@pytest.mark.parametrize("rows", [[], [None]])
def test_handles_empty_input_and_null_text(spark, rows):
    docs_df = make_documents(spark, rows)
    assert values(remove_repeated_spans(docs_df)) == [(0, 0, 0, "")] * len(rows)
    assert values(simhash.near_duplicates(docs_df), "fingerprint") == [0] * len(rows)
