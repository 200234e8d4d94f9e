"""Toxicity classification with weak supervision.

Lexicon and regex labelers vote on every document. A generative label model of their accuracies and
correlations converts the votes into a probability. A linear classifier is trained on these soft
labels, which lets it generalize to terms that no labeler covers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.frames import create_empty_df, create_small_df
from postsieve.llm.blocks import Columns, split_batches, map_batches, map_column
from postsieve.llm.documents import document_key, sanitized_text
from postsieve.llm.label_models import (
    UNLABELED_WEIGHT,
    VoteTree,
    fit_vote_tree,
    sigmoid,
)
from postsieve.llm.toxic_voters import (
    LEXICONS,
    PATTERNS,
    LexiconMatches,
    Terms,
    build_labelers,
)
from postsieve.llm.training import bounded_sample, fit_soft_labels
from postsieve.operators.ranking import first_per_group
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize

# Weight of the synthetic example added for each lexicon and pattern. Its soft label is the
# labeler's estimated accuracy, so the classifier also uses labelers that never fire in its sample.
PRIOR_EXAMPLES = 10.0


@dataclass(frozen=True)
class Features:
    """The classifier's features: counts of `terms`, and match counts per lexicon and pattern."""

    terms: list[str]
    lexicons: dict[str, list[str]]

    def __len__(self) -> int:
        return len(self.terms) + len(self.lexicons) + len(PATTERNS)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract sparse features as sorted `(text, feature, value)` arrays.

        Values are scaled down for long texts, which have more matches by chance.
        """
        matches = LexiconMatches(texts, self.lexicons)
        match_counts = matches.tallies()
        labeler_features = (*np.nonzero(match_counts), match_counts[match_counts > 0])
        term_features = matches.terms.counts(self.terms, even=True)
        rows, feature_ids, counts = map(np.append, term_features, labeler_features)
        feature_ids[len(term_features[0]) :] += len(self.terms)
        order = np.argsort(rows, kind="stable")
        values = counts / np.sqrt(1 + matches.words.lengths[rows] / 100)
        return rows[order], feature_ids[order], values[order]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier weights, with the label model and labelers (`voters`) used in training."""

    features: Features
    weights: np.ndarray
    intercept: float
    voters: list[str]
    label_model: VoteTree


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = 10_000,
    max_mentions: float = 5,
    unknown_weight: float = UNLABELED_WEIGHT,
) -> ToxicityModel:
    """Train a toxicity model on `docs` and optional `labels` (`doc_id`, `toxic`).

    Labels are used to mine two extra lexicons, remove built-in terms that are benign in this
    corpus, and provide ground truth to the label model, which is fitted on the votes of all
    documents. Duplicates count once. Null labels and labels for unknown documents are ignored, and
    conflicting labels resolve to toxic. Empty input produces a model that scores everything 0.

    Args:
        max_examples: maximum sample size, applied separately to term mining and the classifier. The
            classifier's sample reserves up to half for likely toxic documents and is reweighted,
            so rare toxicity is still learned.
        max_mentions: cap on a term's count per document during mining, so that a single text that
            repeats a word does not make it toxic. Infinity disables the cap.
        unknown_weight: see `fit_vote_tree`. Infinity weights labeled and unlabeled rows equally.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key(), sanitized_text())
    labels = (
        create_empty_df(spark, "doc_id long, toxic int") if labels is None else labels
    )
    labels = (
        labels.select("doc_id", F.col("toxic").cast("double"))
        .dropna()
        .groupBy("doc_id")
    )
    labels = materialize(labels.agg(F.max("toxic").alias("known")), "labels")

    sample = F.broadcast(bounded_sample(labels, F.xxhash64("doc_id"), max_examples))
    labeled = (
        docs.select("doc_id", sanitized_text())
        .join(sample, "doc_id")
        .select("text", "known")
    )
    lexicons = _build_lexicons(
        _count_term_mentions(_drop_near_duplicates(labeled), "known", max_mentions)
    )

    # Rows with null ids have no label. Salt them by text digest to avoid a skewed join.
    salt = F.when(F.isnull("doc_id"), F.col("digest")).otherwise(0)
    doc_votes = (
        _apply_labeling_functions(texts, lexicons)
        .select("document.*", "votes")
        .withColumn("spread", salt)
    )
    deduplicated = (
        doc_votes.join(
            labels.withColumn("spread", F.col("doc_id") * 0),
            ["doc_id", "spread"],
            "left",
        )
        .groupBy("digest", "votes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("known").alias("known"))
    )
    deduplicated = materialize(deduplicated, "votes")
    label_model, posteriors = _fit_label_model(
        deduplicated, list(lexicons), unknown_weight
    )

    soft_labels = deduplicated.join(F.broadcast(posteriors), "votes").select(
        F.struct("doc_id", "digest").alias("document"),
        F.coalesce("known", "posterior").alias("posterior"),
    )
    sample = F.broadcast(_sample_by_posterior(soft_labels, max_examples))
    examples = texts.join(sample, "document").select("text", "posterior", "weight")
    examples = materialize(_drop_near_duplicates(examples), "examples")
    mined_terms = _mine_toxic_terms(
        _count_term_mentions(examples, "posterior", max_mentions)
    )
    builtin_lexicons = {name: lexicons[name] for name in LEXICONS}
    features = Features(
        sorted({*mined_terms, *chain.from_iterable(lexicons.values())}),
        builtin_lexicons,
    )
    accuracies = dict(
        zip(build_labelers(list(lexicons)), label_model.accuracies.tolist())
    )
    weights, intercept = _fit_classifier(examples, features, accuracies)
    return ToxicityModel(features, weights, intercept, list(accuracies), label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1, based only on its full text.

    Null and empty texts score the same as texts with no matches. Ids may be null or duplicated.
    Texts may have any length, other columns are ignored, and empty input returns no rows.
    """
    features = model.features
    weights = model.weights
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> Columns:
        rows, feature_ids, values = features.of(texts)
        logits = np.bincount(rows, weights[feature_ids] * values, minlength=len(texts))
        return {"score": sigmoid(intercept + logits)}

    return map_column(
        docs.select("doc_id", sanitized_text()), "text", score_batch, "score double"
    )


def _sample_by_posterior(soft_labels: DataFrame, limit: int) -> DataFrame:
    """Draw a sample stratified by likely toxicity, with a `weight` that corrects sampling bias."""
    likely_toxic = F.col("posterior") >= 0.5
    sizes = soft_labels.agg(F.count_if(likely_toxic), F.count_if(~likely_toxic)).first()
    sample_sizes = [
        min(size, max(limit // 2, limit - other))
        for size, other in (sizes, sizes[::-1])
    ]
    weights = [size / n if n else np.inf for size, n in zip(sizes, sample_sizes)]
    samples = (
        bounded_sample(
            soft_labels.filter(stratum), F.col("document.digest"), n
        ).withColumn("weight", F.lit(weight / min(weights)))
        for stratum, n, weight in zip(
            (likely_toxic, ~likely_toxic), sample_sizes, weights
        )
    )
    return union_by_name(*samples)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by minimum and then maximum shingle hash, which near duplicates tend to share."""
    shingles = F.arrays_zip(
        *(F.slice("words", start, F.size("words")) for start in (1, 2, 3))
    )
    hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
    hashed = sample.withColumn("words", F.split("text", r"\s+")).withColumn(
        "hashes", hashes
    )
    with_signatures = hashed.withColumns(
        {"low": F.array_min("hashes"), "high": F.array_max("hashes")}
    )
    with_signatures = with_signatures.drop("words", "hashes")
    for signature in ("low", "high"):
        with_signatures = first_per_group(
            with_signatures, [signature], [F.xxhash64(*sample.columns)]
        )
    return with_signatures.select(*sample.columns)


def _build_lexicons(term_counts: DataFrame) -> dict[str, list[str]]:
    builtin_counts = term_counts.filter(
        F.col("term").isin(*chain.from_iterable(LEXICONS.values()))
    )
    benign_terms = {
        row.term for row in builtin_counts.filter("toxic < mentions / 2").collect()
    }
    mined_terms = _mine_toxic_terms(term_counts)
    return {
        name: sorted(set(terms) - benign_terms) for name, terms in LEXICONS.items()
    } | {
        "mined_words": [term for term in mined_terms if not term.endswith("*")],
        "mined_stems": [term for term in mined_terms if term.endswith("*")],
    }


def _count_term_mentions(
    sample: DataFrame, label_col: str, max_mentions: float
) -> DataFrame:
    """Return each `term` with its total `mentions` and `toxic` mentions weighted by `label_col`."""

    def count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_batches(batches, "text"):
            terms = Terms(block["text"])
            distinct_terms = terms.distinct()
            rows, term_ids, counts = terms.counts(distinct_terms)
            mentions = np.minimum(counts, max_mentions)
            toxic = mentions * block[label_col].to_numpy()[rows]
            yield {
                "term": distinct_terms,
                "mentions": np.bincount(
                    term_ids, mentions, minlength=len(distinct_terms)
                ),
                "toxic": np.bincount(
                    term_ids, toxic, minlength=len(distinct_terms)
                ).round(2),
            }

    sums = [F.sum(name).alias(name) for name in ("mentions", "toxic")]
    partial_counts = map_batches(
        sample, count_mentions, "term string, mentions double, toxic double"
    )
    return materialize(partial_counts.groupBy("term").agg(*sums), "terms")


def _mine_toxic_terms(term_counts: DataFrame) -> list[str]:
    """Return terms that occur mostly in toxic texts and pass a log-likelihood ratio test.

    The counts must come from a bounded sample, since the terms are collected to the driver.
    """
    totals = term_counts.agg(F.count("*"), F.sum("mentions"), F.sum("toxic"))
    n_terms, total_mentions, total_toxic = totals.first()
    if not n_terms or not 0 < total_toxic < total_mentions:
        return []

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / F.col("mentions") / expected_rate), F.lit(0.0)
        )

    base_rate = total_toxic / total_mentions
    toxic = F.col("toxic")
    llr = weighted_log_ratio(toxic, base_rate) + weighted_log_ratio(
        F.col("mentions") - toxic, 1 - base_rate
    )
    mostly_toxic = toxic / F.col("mentions") >= (2 + base_rate) / 3
    significant_terms = term_counts.filter(
        mostly_toxic & (llr >= float(np.log(n_terms)))
    )
    return sorted(row.term for row in significant_terms.select("term").collect())


def _apply_labeling_functions(
    texts: DataFrame, lexicons: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each text with `votes`, a bitmask of the labelers that fire on it."""

    def compute_votes(block: pa.Array) -> Columns:
        matches = LexiconMatches(block, lexicons)
        fired = [
            labeler.fires(matches)
            for labeler in build_labelers(list(lexicons)).values()
        ]
        return {"votes": np.transpose(fired) @ (1 << np.arange(len(fired)))}

    return map_column(texts, "text", compute_votes, "votes long")


def _fit_label_model(
    doc_votes: DataFrame, lexicons: Sequence[str], unknown_weight: float
) -> tuple[VoteTree, DataFrame]:
    """Fit the label model and return it with the `posterior` of each `votes` bitmask.

    The number of labelers bounds how many distinct bitmasks are collected to the driver.
    """
    polarities = np.array(
        [labeler.toxic for labeler in build_labelers(lexicons).values()]
    )
    vote_counts = doc_votes.groupBy("votes", "known").count().toArrow()
    votes, known_labels, counts = (column.to_numpy() for column in vote_counts.columns)
    fired = (votes[:, None] >> np.arange(len(polarities)) & 1).astype(np.bool_)
    model = fit_vote_tree(fired, counts, known_labels, polarities, unknown_weight)
    posteriors = dict(zip(votes.tolist(), model.posterior(fired).tolist())).items()
    return model, create_small_df(
        doc_votes.sparkSession, "votes long, posterior double", posteriors
    )


def _fit_classifier(
    examples: DataFrame, features: Features, accuracies: Mapping[str, float]
) -> tuple[np.ndarray, float]:
    if examples.isEmpty():
        return np.zeros(len(features)), -np.inf

    def featurize_examples(n_unmasked: int) -> DataFrame:
        def vectorize_texts(texts: pa.Array) -> Columns:
            rows, feature_ids, values = features.of(texts)
            splits = np.searchsorted(rows, np.arange(1, len(texts)))
            vectors = zip(
                np.split(feature_ids, splits),
                np.split(values * (feature_ids < n_unmasked), splits),
            )
            return {
                "features": [
                    (0, len(features), idx.tolist(), x.tolist()) for idx, x in vectors
                ]
            }

        return map_column(examples, "text", vectorize_texts, vector_schema)

    def one_hot_encode(feature_ids: pa.Array) -> Columns:
        return {
            "features": [
                (0, len(features), idx, [1.0]) for idx in feature_ids.to_pylist()
            ]
        }

    prior_rows = enumerate(
        map(accuracies.get, [*features.lexicons, *PATTERNS]), len(features.terms)
    )
    priors = create_small_df(
        examples.sparkSession, "entry int, posterior double", prior_rows
    ).coalesce(1)
    priors = priors.withColumns(
        {"entry": F.array("entry"), "weight": F.lit(PRIOR_EXAMPLES)}
    )
    vector_schema = StructType().add("features", VectorUDT())
    # Also train on each text with the labeler features masked. Otherwise they would explain the
    # labels on their own and leave no signal for the term features.
    texts = union_by_name(
        featurize_examples(len(features)), featurize_examples(len(features.terms))
    )
    texts = texts.withColumn("weight", F.col("weight") / 2)
    classifier = fit_soft_labels(
        union_by_name(texts, map_column(priors, "entry", one_hot_encode, vector_schema))
    )
    return classifier.coefficients.toArray(), classifier.intercept
