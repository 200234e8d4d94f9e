"""PII detection and redaction by weak supervision, using only SQL expressions and Spark ML.

Regexes generate candidate spans, and labelers vote on them. Expectation-maximization over the vote
counts estimates each labeler's accuracy, which gives every candidate a soft label. A classifier is
then trained on these labels, with span shape and context words as additional features.
"""

import json

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.documents import (
    document_key,
    row_struct,
    sanitized_text,
    replace_text,
)
from postsieve.llm.label_models import fit_reliabilities
from postsieve.llm.pii_labelers import (
    BASE_ENTITY_TYPES,
    ENTITY_TYPES,
    is_valid,
    build_labelers,
)
from postsieve.llm.spans import find_spans, replace_spans
from postsieve.llm.training import fit_soft_labels
from postsieve.scratch import materialize

# Number of hash buckets for context words, which bounds the number of distinct training rows.
WORD_CLASSES = 64
N_FEATURES = 1 << 14


def detect_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with `start`, `end`, `kind`, `base` and `score`.

    Spans are sorted by start. `base` spans are valid matches of `BASE_ENTITY_TYPES` and are always
    returned, even if they overlap. Other spans must score at least `threshold` and are dropped if
    they overlap a base span or an earlier span. Null and empty texts have no spans. Ids may be null
    or duplicated. Texts are never truncated or shuffled. Other columns are ignored. Empty input
    returns no rows.
    """
    with_spans = docs.select(document_key()).join(
        _detect_pii_spans(docs, threshold), "document", "left"
    )
    return with_spans.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>` and update `n_chars` to match.

    Rows without PII are unchanged, so null text stays null. All rows are preserved, including
    duplicates, as are all other columns regardless of name. Empty input returns no rows.
    """
    keyed_rows = docs.select(document_key(), row_struct())
    with_spans = keyed_rows.join(_detect_pii_spans(docs, threshold), "document", "left")
    redacted_text = replace_spans(
        F.coalesce("row.text", F.lit("")),
        F.col("cuts"),
        lambda span: F.format_string("<%s>", F.upper(span["kind"])),
    )
    return replace_text(with_spans.select("row", redacted_text.alias("new_text")))


def vote_on_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with a `votes` struct and classifier features (`clues`)."""
    prefilters = list(dict.fromkeys(entity.needs for entity in ENTITY_TYPES.values()))
    prefilter_matches = F.array(
        *(sanitized_text().rlike(pattern) for pattern in prefilters)
    )

    def find_entity_spans(name: str) -> Column:
        spans = find_spans(F.col("text"), ENTITY_TYPES[name].pattern)
        tagged = F.transform(spans, lambda span: span.withField("kind", F.lit(name)))
        return F.when(
            F.col("met")[prefilters.index(ENTITY_TYPES[name].needs)], tagged
        ).otherwise(F.array())

    candidates = (
        docs.select(document_key(), sanitized_text(), prefilter_matches.alias("met"))
        .select("document", F.inline(F.concat(*map(find_entity_spans, ENTITY_TYPES))))
        .withColumn("valid", is_valid())
    )
    votes = F.struct(
        *(vote.cast("tinyint").alias(name) for name, vote in build_labelers().items())
    )
    is_base = F.col("kind").isin(*BASE_ENTITY_TYPES) & F.col("valid")
    return candidates.select(
        "document",
        "start",
        "end",
        "kind",
        is_base.alias("base"),
        votes.alias("votes"),
        _candidate_features(),
    )


def estimate_reliabilities(vote_counts: DataFrame) -> dict[str, float]:
    """Estimate each labeler's accuracy from rows of `votes` and their `count`.

    Collects one row per vote pattern to the driver: a few thousand at most for a dozen labelers.
    """
    labeler_names = vote_counts.schema["votes"].dataType.names
    rows = sorted(vote_counts.groupBy("votes").agg(F.sum("count")).collect())
    votes = np.array([row[0] for row in rows]).reshape(-1, len(labeler_names))
    model = fit_reliabilities(votes, np.array([row[1] for row in rows]))
    return dict(zip(labeler_names, model.accuracies.tolist()))


def _candidate_features() -> Column:
    def hash_context_word(col_name: str, pattern: str) -> Column:
        return F.pmod(
            F.hash(F.lower(F.regexp_extract(col_name, pattern, 1))), F.lit(WORD_CLASSES)
        )

    features = {
        "any": F.lit(""),
        "length": F.floor(F.log2(F.length("value")) * 2),
        "before": hash_context_word("before", r"(\p{L}+)\P{L}*\z"),
        "after": hash_context_word("after", r"(\p{L}+)"),
    }
    tokens = (
        F.concat_ws(" ", "kind", F.lit(name), feature)
        for name, feature in features.items()
    )
    return F.array(*tokens).alias("clues")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Train a classifier on the posteriors of all candidates and add its prediction as `score`."""
    if candidates.isEmpty():
        return candidates.withColumn("score", F.lit(0.0))
    example_counts = materialize(candidates.groupBy("votes", "clues").count(), "cases")
    reliabilities = estimate_reliabilities(example_counts)
    votes = {name: F.col("votes")[name] for name in reliabilities}
    logit = sum(
        votes[name] * float(np.log(p / (1 - p))) for name, p in reliabilities.items()
    )
    vote_tokens = (
        F.when(vote != 0, F.concat(F.lit(name), vote)) for name, vote in votes.items()
    )
    tokens = F.concat("clues", F.array_compact(F.array(*vote_tokens)))
    terms = F.transform(tokens, lambda token: F.hash(token))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    )

    # Weight examples by log count so that heavily duplicated ones do not dominate training.
    examples = example_counts.withColumns(
        {
            "terms": terms,
            "posterior": 1 / (1 + F.exp(-logit)),
            "weight": 1 + F.log("count"),
        }
    )
    classifier = fit_soft_labels(hashing_tf.transform(examples))
    return candidates.withColumn("score", predict_probability(terms, classifier))


def predict_probability(terms: Column, classifier: LogisticRegressionModel) -> Column:
    """Build a SQL expression equivalent to applying `HashingTF` and `classifier` to integer terms.

    The fitted model must not be sent to executors. Its training summary references the Spark
    session, which is no longer serializable once it has observed a write.
    """
    coefficients_json = json.dumps(classifier.coefficients.toArray().tolist())
    weights = F.from_json(F.lit(coefficients_json), "array<double>")

    def add_term_weight(logit: Column, term: Column) -> Column:
        return logit + weights[F.pmod(F.hash(term), F.lit(classifier.numFeatures))]

    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(classifier.intercept), add_term_weight))
    )


def _detect_pii_spans(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each document's `spans`, plus non-overlapping ranges (`cuts`) covering the same text."""
    scored = _score_candidates(materialize(vote_on_candidates(docs), "candidates"))
    is_learned_match = ~F.col("kind").isin(*BASE_ENTITY_TYPES) & (
        F.col("score") >= threshold
    )
    fields = ["start", "end", "kind", "base", "score"]
    accepted = (
        scored.filter(F.col("base") | is_learned_match)
        .select("document", *fields)
        .distinct()
    )

    doc_window = Window.partitionBy("document").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = doc_window.orderBy(
        "start", F.desc("base"), F.desc("end"), F.desc("score"), "kind"
    )
    following = doc_window.orderBy(F.desc("start"))
    max_prev_end = F.coalesce(F.max("end").over(preceding), F.lit(0))
    next_base_start = F.coalesce(
        F.min(F.when(F.col("base"), F.col("start"))).over(following), "end"
    )
    should_keep = F.col("base") | (
        (max_prev_end <= F.col("start")) & (next_base_start >= F.col("end"))
    )
    resolved = (
        accepted.withColumn("clear", should_keep)
        .filter("clear")
        .withColumn("reach", max_prev_end)
    )

    trimmed_span = F.struct(F.greatest("start", "reach").alias("start"), "end", "kind")
    return resolved.groupBy("document").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("spans"),
        F.array_sort(
            F.collect_list(F.when(F.col("end") > F.col("reach"), trimmed_span))
        ).alias("cuts"),
    )
