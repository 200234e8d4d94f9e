"""Test MinHash duplicate groups against an all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm import minhash, queries, queries_sql
from postsieve.llm.kernels import one_permutation
from postsieve.llm.minhash import MinHashConfig
from tests.comparison import assert_matches_sql
from tests.helpers import bag, values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    prose,
)

RULE = MinHashConfig(shingle_words=4)


def reference_shingles(
    text: str | None, shingle_words: int = 4
) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_words]) for start in starts}


def brute_force_duplicates(rows: list[tuple[int | None, str | None]]) -> Counter:
    sets, groups = [reference_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    expected = Counter()
    for (doc_id, _), shingles, doc_group in zip(rows, sets, groups):
        member_ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        min_id = min(member_ids, default=None)
        expected[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return expected


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_corpus() -> list[tuple[int, str]]:
    """Build near-threshold groups, a transitive chain and texts dominated by a shared footer."""
    texts = [
        apply_random_edits(prose(1, 160), seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [
        apply_random_edits(prose(2, 104), seed, 1 + seed % 2)
        for seed in range(100, 140)
    ]
    source_words = prose(3, 800).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 400, 9)]
    footer = prose(4, 96)
    texts += [f"{prose(seed, 8 * (1 + seed % 6))} {footer}" for seed in range(200, 280)]
    texts += [
        apply_random_edits(text, seed, 2)
        for seed, text in enumerate(texts[-12:], start=300)
    ]
    texts += [texts[0].upper(), texts[0], prose(5), prose(6)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def find_duplicate_groups(spark, rows, config=RULE) -> Counter:
    return bag(
        minhash.find_near_duplicates(make_documents(spark, rows), config).drop(
            "document"
        )
    )


@pytest.mark.parametrize("width", [1, 4, 5])
def test_hashed_shingle_intersection_sizes_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "A  B",
        "b a",
        "a a a a a a",
        "É",
        "é",
    ]
    texts += [prose(1, 6000), apply_random_edits(prose(1, 6000), 1, 40)]
    hashed_sets = MinHashConfig(width).sets_of(pa.array(texts))
    reference_sets = [reference_shingles(text, width) for text in texts]
    expected = [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]
    assert (
        one_permutation.compute_intersection_sizes(hashed_sets, hashed_sets).tolist()
        == expected
    )


@pytest.mark.parametrize("n_words", [12, 48, 903])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    shift = (n_words - 3) // 9
    words_by_pair = [
        [f"{pair}w{n}" for n in range(n_words + shift)] for pair in range(400)
    ]
    texts = [
        " ".join(part)
        for words in words_by_pair
        for part in (words[:n_words], words[shift:])
    ]
    signatures = one_permutation.compute_signatures(RULE.sets_of(pa.array(texts)), 160)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    band_keys = one_permutation.compute_band_keys(signatures, 32)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert not (band_keys[2::2] == band_keys[:-2:2]).any()


def test_complete_bipartite_graph_reduces_to_spanning_tree():
    edges = one_permutation.build_spanning_edges(
        np.ones((50, 40), bool), *np.split(np.arange(90), [50])
    )
    assert edges.shape == (2, 89) and set(edges.ravel()) == set(range(90))


@pytest.mark.parametrize("n_links", [0, 1, 150, 300, 2000])
def test_star_edges_connect_each_node_to_its_component_minimum(n_links):
    edges = np.random.default_rng(n_links).integers(-200, 200, (2, n_links))
    roots = {node: node for node in edges.ravel().tolist()}
    for a, b in edges.T.tolist():
        low, high = sorted([roots[a], roots[b]])
        roots = {node: low if root == high else root for node, root in roots.items()}
    expected = sorted([node, root] for node, root in roots.items() if node != root)
    assert one_permutation.build_star_edges(edges).T.tolist() == expected


def test_edge_case_groups_match_brute_force(spark):
    rows = edge_case_corpus()
    assert find_duplicate_groups(spark, rows) == brute_force_duplicates(rows)


def test_groups_match_brute_force_with_small_slices_and_single_hub(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash, "SLICE_SHINGLES", 3000)
    monkeypatch.setattr(minhash, "FIRST_HUBS", 1)
    monkeypatch.setattr(minhash, "FOLDED_LINKS", 1)
    monkeypatch.setattr(minhash, "BYTES_PER_TASK", 100)
    rows = edge_case_corpus()
    assert find_duplicate_groups(spark, rows) == brute_force_duplicates(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(300)]
    spans = [(0, 83), (0, 103), (150, 232), (150, 253)]
    rows = [
        (doc_id, " ".join(words[start:stop]))
        for doc_id, (start, stop) in enumerate(spans)
    ]
    assert sorted(find_duplicate_groups(spark, rows)) == [
        (0, 80, 0, True),
        (1, 100, 0, False),
        (2, 79, 2, True),
        (3, 100, 3, True),
    ]


def test_large_candidate_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    footer = prose(1, 80)
    original_tiles = minhash._tiles
    comparison_counts = []

    def spy_on_tiles(candidates_df, texts_df):
        tiles_df = original_tiles(candidates_df, texts_df)
        for sides in values(tiles_df, "tile.side"):
            comparison_counts.append(
                sum(side <= 0 for side in sides) * sum(side >= 0 for side in sides)
            )
        return tiles_df

    monkeypatch.setattr(minhash, "_tiles", spy_on_tiles)
    texts = [apply_random_edits(prose(2, 200), seed, 1) for seed in range(1500)]
    texts += [f"{prose(seed, 32)} {footer}" for seed in range(10, 1510)]
    retained_ids = [
        doc_id
        for doc_id, _, _, is_retained in find_duplicate_groups(spark, texts)
        if is_retained
    ]
    assert sorted(retained_ids) == [0, *range(1500, 3000)]
    assert sum(comparison_counts) <= minhash.FIRST_HUBS * len(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *edge_case_rows(),
        (60, None),
        (61, " A "),
        (None, prose(3)),
        (62, prose(1, 29_000)),
    ]
    assert find_duplicate_groups(spark, rows) == brute_force_duplicates(rows)
    assert not find_duplicate_groups(spark, [])


def test_drop_near_duplicates_preserves_all_columns(spark):
    docs_df = make_documents(
        spark, [prose(1), None, apply_random_edits(prose(1), 1, 1), None, prose(2)]
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(values(deduplicated_df, "doc_id")) == [0, 1, 3, 4]


def test_sample_document_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.minhash_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, queries_sql.MINHASH_DUPLICATE_GROUPS, sample_dir)
