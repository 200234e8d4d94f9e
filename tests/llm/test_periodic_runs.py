"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from postsieve.llm import queries
from postsieve.llm.kernels import periodicity
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tests.helpers import bag, table, values
from tests.llm.corpus import make_documents, edge_case_rows, prose


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            n_pairs = len(list(pairs))
            if is_match and n_pairs + period >= max(min_length, 2 * period):
                run = words[start : start + n_pairs + period]
                if all(run[shift:] != run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += n_pairs
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_by_sequence(sequences: list[list[int]], min_length: int) -> list[list[tuple]]:
    words = Ragged.from_lists(sequences)
    runs = [[] for _ in sequences]
    for start, length, period in periodicity.find_runs(words, min_length).T.tolist():
        row = words.row_at(start)
        runs[row].append((start - words.offsets[row], length, period))
    return runs


def adversarial_sequences() -> list[list[int]]:
    """Generate Fibonacci and Thue-Morse words, plus random sequences with nested repeats."""
    rng = random.Random(1)
    previous = [0]
    fibonacci = [0, 1]
    while len(fibonacci) < 300:
        previous, fibonacci = fibonacci, fibonacci + previous
    sequences = [
        [],
        [7],
        [7] * 40,
        [7] * 11,
        fibonacci,
        [n.bit_count() % 2 for n in range(256)],
    ]
    for _ in range(300):
        words = []
        alphabet_size = rng.choice([2, 3, 8, 200])
        for _ in range(rng.randrange(6)):
            words += rng.choices(range(alphabet_size), k=rng.randrange(1, 9))
            repeated_suffix = words[-rng.randrange(1, 30) :] * 5
            words += repeated_suffix[: rng.randrange(min(len(repeated_suffix), 45))]
        sequences.append(words)
    return sequences


@pytest.mark.parametrize("passes", [0, 1, periodicity.ARRAY_PASSES])
@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_brute_force(monkeypatch, passes, min_length):
    monkeypatch.setattr(periodicity, "ARRAY_PASSES", passes)
    sequences = adversarial_sequences()
    expected = [reference_runs(words, min_length) for words in sequences]
    assert runs_by_sequence(sequences, min_length) == expected


def test_recursive_splitting_isolates_periodic_segment():
    words = [*range(20), 99, *range(20), *[50, 51, 52] * 5, 7]
    segments = periodicity.find_candidate_segments(Ragged.from_lists([words]), 12)
    assert segments.T.tolist() == [[41, 56]]


def test_handles_very_long_periodic_and_aperiodic_sequences():
    aperiodic_chain = [word for n in range(100_000) for word in (n + 1, n)]
    sequences = [[3] * 200_000, [*range(70_001)] * 3, aperiodic_chain]
    assert runs_by_sequence(sequences, 12) == [
        [(0, 200_000, 1)],
        [(0, 210_003, 70_001)],
        [],
    ]


def test_collapse_preserves_whitespace_and_all_columns(spark):
    repetitive_text = "Title\n\n  go ön\tgo ön go ön\ngo ön go ön go ön go  \nThe end. "
    rows = [
        (1, repetitive_text, 0, "x"),
        (2, None, None, "y"),
        (3, "Go go " * 5 + "go go", 35, None),
    ]
    docs_df = table(spark, "doc_id long, text string, n_chars int, runs string", rows)
    collapsed_text = "Title\n\n  go ön  \nThe end. "
    assert bag(collapse_periodic_runs(docs_df)) == Counter(
        [(1, collapsed_text, 26, "x"), *rows[1:]]
    )


def test_summarises_nested_and_tied_runs(spark):
    texts = [" ".join(map(str, words)) for words in adversarial_sequences()] + [
        "a " * 12 + "b c " * 6
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = text.split()
        runs = reference_runs(words)
        dropped_indices = {
            i for start, n, period in runs for i in range(start + period, start + n)
        }
        collapsed_text = " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        longest = max(runs, key=lambda run: run[1], default=None)
        longest_stats = (
            (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
        )
        runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (runs_csv, collapsed_text)
        )
        expected.append((doc_id, len(runs), *longest_stats, *digests))
    summary_df = queries.summarise_runs(
        find_periodic_runs(make_documents(spark, texts))
    )
    assert bag(summary_df) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (50, f"{prose(2)} {prose(2)}")]
    result_df = find_periodic_runs(make_documents(spark, rows))
    expected = [(doc_id, 0, text or "") for doc_id, text in rows[:-1]] + [
        (50, 120, prose(2))
    ]
    assert bag(result_df, "doc_id", "n_dropped", "text") == Counter(expected)
    assert values(find_periodic_runs(make_documents(spark, [None]))) == [
        (0, 0, [], 0, "")
    ]
    assert find_periodic_runs(make_documents(spark, [])).isEmpty()
