"""Tests for label model parameter recovery and weakly supervised toxicity classification.

The abusive texts are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from postsieve.llm import queries
from postsieve.llm.label_models import fit_reliabilities, fit_vote_tree
from postsieve.llm.toxic_voters import PATTERNS, STEM_LENGTHS
from postsieve.llm.toxicity import (
    Features,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import bag, table, values
from tests.llm.corpus import make_documents, edge_case_rows, prose


def make_text_with_words(seed: int, *extra_words: str) -> str:
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_recovers_voter_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    agreement = np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
    votes = (
        rng.choice([-1, 1], (50_000, 1)) * agreement * (rng.random((50_000, 4)) < 0.7)
    )
    model = fit_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_correlated_voters_are_not_double_counted():
    rng = np.random.default_rng(2)
    y_true = rng.random(40_000) < 0.2
    votes = rng.random((40_000, 4)) < np.where(
        y_true[:, None], 0.7, [0.02, 0.02, 0.02, 0.3]
    )
    observed_labels = np.where(rng.random(40_000) < 0.05, y_true, -1)
    patterns = np.column_stack([votes, votes[:, 3], votes[:, 3], observed_labels])
    patterns, counts = np.unique(patterns, axis=0, return_counts=True)
    observed_labels = np.where(patterns[:, -1] < 0, np.nan, patterns[:, -1])
    model = fit_vote_tree(
        patterns[:, :-1] > 0, counts, observed_labels, np.ones(6, int)
    )

    assert model.correlations[3, 4] > 0.9 > 0.2 > abs(model.correlations[0, 1])
    assert model.accuracies[[0, 3]] == pytest.approx(
        [0.14 / 0.156, 0.14 / 0.38], abs=0.04
    )
    assert model.posterior(np.array([[0, 0, 0, 1, 1, 1]], bool))[0] < 0.05


def test_classifier_learns_term_not_covered_by_voters(spark):
    toxic = [
        make_text_with_words(seed, "idiot", "worthless", "zorblax", "zorblax")
        for seed in range(30)
    ]
    docs = make_documents(
        spark, [*toxic, *(make_text_with_words(seed) for seed in range(30, 200))]
    )
    model = train_toxicity_model(docs)
    eval_texts = [
        make_text_with_words(300, *["zorblax"] * 3),
        make_text_with_words(301, "IDIOT!", "zorblax"),
        prose(302),
    ]
    scores = values(score_toxicity(make_documents(spark, eval_texts), model), "score")
    assert min(scores[:2]) > 0.3 > 0.05 > scores[2]


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark, as_if_large):
    toxic = [
        (seed, make_text_with_words(seed, "zorblax", "zorblaxes"))
        for seed in range(100, 115)
    ]
    clean = [
        *edge_case_rows(),
        *((seed, make_text_with_words(seed, "trash")) for seed in range(200, 260)),
    ]
    labels = [(doc_id, 1) for doc_id, _ in toxic[:10]] + [
        (seed, 0) for seed in range(200, 240)
    ]
    labels += [(None, 1), (1, None), (100, 0), (100, 1), (9999, 1)]
    docs = make_documents(spark, [*toxic, *clean])
    model = train_toxicity_model(docs, table(spark, "doc_id long, toxic int", labels))
    scored = values(score_toxicity(docs, model))
    assert [doc_id for doc_id, _ in scored] == [
        doc_id for doc_id, _ in [*toxic, *clean]
    ]
    assert [0.3 <= score <= 1 for _, score in scored] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(make_documents(spark, []))
    assert values(score_toxicity(make_documents(spark, []), model)) == []
    assert values(
        score_toxicity(make_documents(spark, [None, "idiot"]), model), "score"
    ) == [0, 0]


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labels = queries.read_table(spark, sample_dir, "labels")
    confusion_matrix = bag(scores.join(labels, "doc_id"), "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_voters_with_no_training_coverage_still_affect_scores(spark, sample_dir):
    tables = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    abusive = [
        "I will kill you. You should die.",
        "What a shitty bastard.",
        "Quel connard !",
    ]
    docs = make_documents(spark, [*abusive, "", "Thank you, that was kind."])
    scores = values(score_toxicity(docs, train_toxicity_model(*tables)), "score")
    assert min(scores[:3]) >= 0.3 > 0.1 > max(scores[3:])


def test_rare_toxicity_is_learned_from_a_small_sample(spark):
    toxic = [
        make_text_with_words(seed, "idiot", "worthless", "zorblax", "zorblax")
        for seed in range(15)
    ]
    docs = make_documents(
        spark, [*toxic, *(make_text_with_words(seed) for seed in range(15, 3000))]
    )
    model = train_toxicity_model(
        docs, max_examples=60, max_mentions=np.inf, unknown_weight=np.inf
    )
    scores = values(score_toxicity(docs, model), "score")
    assert "zorblax" in model.features.terms and min(scores[:15]) > 0.3 > 0.01 > max(
        scores[15:]
    )


def test_scores_match_per_word_baseline(spark):
    terms = ["fool", "idio*", "idiot*"]
    lexicons = {"names": ["fool", "idiot*"], "other": ["vile"]}
    features = Features(terms, lexicons)
    weights = np.random.default_rng(0).normal(size=len(features))
    texts = [
        make_text_with_words(1, "Idiots,", "fool", "fools", "vile", "idiom"),
        "Shut up, you IDIOT!",
        "",
    ]

    def baseline_score(text: str) -> float:
        words = re.findall(r"\w+", text.lower())
        counts = Counter()
        for word in words:
            variants = {word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)}
            counts.update(
                dict.fromkeys(
                    matched := variants & set(terms), max(len(matched), 1) ** -0.5
                )
            )
            counts.update(
                name for name, lexicon in lexicons.items() if variants & set(lexicon)
            )
        feature_vector = [counts[name] for name in (*terms, *lexicons)]
        feature_vector += [
            len(re.findall(pattern, text)) for pattern in PATTERNS.values()
        ]
        return 1 / (
            1 + np.exp(2 - weights @ feature_vector / (1 + len(words) / 100) ** 0.5)
        )

    model = ToxicityModel(features, weights, -2, voters=[], label_model=None)
    scores = values(score_toxicity(make_documents(spark, texts), model), "score")
    assert scores == pytest.approx(list(map(baseline_score, texts)))
