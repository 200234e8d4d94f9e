"""Test quality metrics against a Python baseline and band-based filtering of low-quality text."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postsieve.llm import queries
from postsieve.llm.quality import (
    COUNT_COLUMNS,
    FERTILITY_COLUMNS,
    assess_quality,
    drop_low_quality,
    fit_bands,
    compute_document_metrics,
)
from tests.helpers import bag, values
from tests.llm.corpus import make_documents, edge_case_rows, prose

TO_CYRILLIC = str.maketrans("abcdefghiklmnoprstuvwy", "абцдефгхиклмнопрстувшы")


@pytest.fixture(scope="module")
def vocabularies():
    return queries.get_fertility_vocabularies()


def baseline_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_baseline_on_edge_case_rows(spark, vocabularies, as_if_large):
    half_repeated = "p q r " * 9 + prose(1, 27)
    extra_texts = [
        "a b\na b\n \n \na b\r\nc",
        "a b c",
        "a b c",
        "a a a a",
        "#*$ %&|<>!",
    ]
    extra_texts += [half_repeated, half_repeated + " p q r"]
    rows = [*edge_case_rows(), *enumerate(extra_texts, start=60)]
    assessed = assess_quality(make_documents(spark, rows), vocabularies)
    assert bag(assessed, "doc_id", *COUNT_COLUMNS, "base_failed") == Counter(
        (doc_id, *baseline_counts(text)) for doc_id, text in rows
    )
    assert assessed.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_fertility_metrics_match_tokenizer_output(spark, vocabularies):
    words = "the cat and the hat 🌱 and the bat".split()
    processor = vocabularies[0].processor()
    ids = [token for tokens in processor.encode(words) for token in tokens]
    entropy = -sum(
        n / len(ids) * math.log(n / len(ids), len(ids)) for n in Counter(ids).values()
    )
    expected = len("".join(words)) / len(ids), 4 / len(ids), entropy
    metrics = compute_document_metrics(
        make_documents(spark, ["\n".join(words)]), vocabularies[:1]
    )
    assert values(metrics, *FERTILITY_COLUMNS) == [pytest.approx(expected)]


def test_drops_low_quality_text_and_keeps_latin_and_cyrillic_prose(spark, vocabularies):
    clean = [prose(seed) for seed in range(30)] + [
        prose(7).lower().translate(TO_CYRILLIC)
    ]
    # Synthetic test data, deliberately corrupted.
    low_quality = [
        prose(40).replace(" ", " | "),
        prose(41).upper().replace(" ", "!! "),
        " ".join(
            f"{word}{chr(0xE000 + 97 * n)}"
            for n, word in enumerate(prose(42, 60).split())
        ),
        " ".join(str(number**3) for number in range(80)),
    ]
    docs = make_documents(
        spark, [*clean, *low_quality, None, (3, clean[3]), (None, clean[4])]
    )
    filtered = drop_low_quality(docs, vocabularies)
    assert filtered.columns == docs.columns
    assert bag(filtered, "doc_id") == Counter([*range(len(clean)), 3, None])


def test_bands_are_fitted_per_language(spark, vocabularies):
    fragmented = [
        " ".join(re.findall("..", prose(seed).replace(" ", ""))) for seed in range(12)
    ]
    docs = make_documents(spark, [*map(prose, range(20)), *fragmented])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") > 20, "xx").otherwise("en"))
    bands = fit_bands(compute_document_metrics(docs, vocabularies))
    assessed = assess_quality(docs, vocabularies, bands=bands)
    assert values(assessed.filter("NOT kept"), "doc_id") == [20]


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert values(assess_quality(make_documents(spark, []), vocabularies)) == []


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    assessed = queries.document_quality(spark, sample_dir).filter("n_words >= 50")
    confusion_matrix = bag(assessed.join(labels, "doc_id"), "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
