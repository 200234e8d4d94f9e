"""Test hard negative mining against brute-force scoring. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsieve.llm import vector_index
from postsieve.llm.hard_negatives import MiningRule, mine_hard_negatives
from postsieve.llm.kernels.multi_index import (
    NO_LIMIT,
    CellIndex,
    Codebooks,
    Rows,
    WindowSearch,
    select_retrievable_rows,
    multi_sequence,
)
from postsieve.session import configured
from tests.helpers import bag, table

CONFLICTING_COLUMNS = (
    "vector",
    "packed",
    "score",
    "rank",
    "window",
    "lows",
    "codes",
    "block",
    "_rank",
)


def make_clustered_vectors(n_rows: int, n_dims: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    centroids = rng.normal(0, 0.3, (12, n_dims))
    return centroids[rng.integers(12, size=n_rows)] + rng.normal(
        0, spread, (n_rows, n_dims)
    )


def brute_force_negatives(
    rows: list[tuple], rule: MiningRule = MiningRule()
) -> Counter:
    vectors = {
        n: (label, [math.floor(256 * x) for x in vector]) for n, label, vector in rows
    }
    expected = Counter()
    for anchor, (label, vector) in (
        (n, row) for n, row in vectors.items() if n % 10 == 0
    ):
        scores = {
            n: sum(map(int.__mul__, vector, other)) for n, (_, other) in vectors.items()
        }
        ranked_ids = sorted(set(scores) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked_ids if vectors[n][0] == label][
            : rule.n_positives
        ]:
            low, high = (
                rule.min_percent * scores[positive],
                rule.max_percent * scores[positive],
            )
            negatives = [
                n
                for n in ranked_ids
                if vectors[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negatives[: rule.n_negatives], start=1):
                expected[
                    anchor, positive, rank, negative, scores[positive], scores[negative]
                ] += 1
    return expected


def run_mining(
    spark, rows: list[tuple], rule: MiningRule = MiningRule(), **index_options
) -> Counter:
    embeddings_df = table(
        spark, "vec_id long, label int, embedding array<double>", rows
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    index = vector_index.build_index(embeddings_df, **index_options)
    return bag(mine_hard_negatives(index, F.col("vec_id") % 10 == 0, rule))


def test_multi_sequence_yields_each_cell_once_by_descending_bound():
    bounds = np.random.default_rng(0).integers(5, size=(2, 9)).astype(float)
    sums, cells = zip(*multi_sequence(bounds))
    assert sorted(cells) == list(range(81)) and list(sums) == sorted(sums, reverse=True)
    assert list(sums) == np.add.outer(*bounds).ravel()[list(cells)].tolist()


def test_search_on_clustered_vectors_stops_early_with_exact_results():
    vectors = np.floor(256 * make_clustered_vectors(20_000, 32, 0.02))
    rows = Rows(np.arange(len(vectors)), np.zeros(len(vectors), np.int64), vectors)
    codebooks = Codebooks.fit(vectors[:1000], 32)
    limits = np.full((50, 1), NO_LIMIT)
    search = WindowSearch(
        rows.take(slice(50)), 1 - limits, limits, depth=10, same_label=True
    )
    search.scan(CellIndex(codebooks, rows, *codebooks.encode(vectors)))

    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert search.ids.tolist() == np.argsort(-scores, kind="stable")[:, :10].tolist()
    assert search.n_scored < 0.25 * scores.size


@pytest.mark.parametrize("same_label", [True, False])
def test_pruning_duplicate_vectors_scores_fewer_rows_with_same_results(same_label):
    vectors = np.floor(256 * make_clustered_vectors(6000, 8, 0.3))
    vectors[::3] = 300
    rows = Rows(np.arange(len(vectors)), np.arange(len(vectors)) % 2, vectors)
    codebooks = Codebooks.fit(vectors[:500], 8)
    limits = np.full((90, 1), NO_LIMIT)
    codes, distances = codebooks.encode(vectors)
    retained_indices = select_retrievable_rows(rows, distances, depth=5)
    assert len(retained_indices) == 4000 + 2 * 6

    def run_search(indices: np.ndarray | slice) -> WindowSearch:
        search = WindowSearch(rows.take(slice(90)), 1 - limits, limits, 5, same_label)
        search.scan(
            CellIndex(
                codebooks, rows.take(indices), codes[:, indices], distances[:, indices]
            )
        )
        return search

    pruned = run_search(retained_indices)
    unpruned = run_search(slice(None))
    assert pruned.ids.tolist() == unpruned.ids.tolist()
    # The 30 queries that are duplicates themselves cannot skip the cell holding the duplicates.
    assert unpruned.n_scored - pruned.n_scored >= 30 * (
        len(vectors) - len(retained_indices)
    )


def test_distinct_equidistant_vectors_are_not_pruned():
    rows = Rows(np.arange(9), np.zeros(9, np.int64), np.eye(9))
    assert len(select_retrievable_rows(rows, np.ones((2, 9)), depth=1)) == 9


@pytest.mark.parametrize("spread", [0.05, 0.5])
def test_triplets_match_brute_force(spark, spread):
    rows = [
        (n, n % 7, vector)
        for n, vector in enumerate(
            make_clustered_vectors(900, 15, spread).tolist(), -200
        )
    ]
    expected = brute_force_negatives(rows)
    assert len(expected) > 3000 and run_mining(spark, rows) == expected


def test_mining_is_exact_with_ties_skew_many_blocks_and_small_sample(
    spark, monkeypatch
):
    for name, size in (
        ("BLOCK_NUMBERS", 1500),
        ("HELD_NUMBERS", 120),
        ("STRIPE_NUMBERS", 900),
    ):
        monkeypatch.setattr(vector_index, name, size)
    vectors = (np.random.default_rng(1).integers(-2, 4, (700, 4)) / 256).tolist()
    rows = [(n, min(n % 11, 3), vectors[n if n % 3 else 0]) for n in range(700)]
    rule = MiningRule(n_positives=3, n_negatives=7, min_percent=50, max_percent=100)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert run_mining(spark, rows, rule, max_sample=3) == brute_force_negatives(
            rows, rule
        )


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = np.random.default_rng(2).integers(2**27, 2**29, (120, 6)) / 256
    rows = [(n, n % 3, vector) for n, vector in enumerate(vectors.tolist())]
    expected = brute_force_negatives(rows)
    assert expected and run_mining(spark, rows) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (n, n % 3, vector)
        for n, vector in enumerate(make_clustered_vectors(80, 4, 0.3).tolist())
    ]
    rows += [(100, 0, []), (110, 1, [0.5]), (120, 9, [0.1] * 4), (121, 2, [0.2] * 7)]
    invalid_rows = [
        (None, 1, [1.0]),
        (130, None, [1.0]),
        (140, 1, None),
        (150, 1, [1.0, None]),
    ]
    invalid_rows += [
        (160 + n, 1, [x, 1.0]) for n, x in enumerate((math.nan, -math.inf, 1e30))
    ]
    duplicate_id_rows = [rows[10], rows[11], (20, 8, [0.3] * 4)]
    assert run_mining(
        spark, rows + invalid_rows + duplicate_id_rows
    ) == brute_force_negatives(rows)
    assert not run_mining(spark, []) and not run_mining(spark, [(0, 1, [])])
