"""Document quality filters based on word counts, repetition and tokenizer fertility.

Prose tokenizes efficiently with public tokenizers and has high token entropy. Markup, tables,
all-caps text and corrupted encodings need more tokens per character, fall back to raw bytes or
repeat a few tokens. Typical values depend on the language and script, so a threshold band is
fitted for each (language, script) group across its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, map_column
from postsieve.llm.documents import document_key, row_struct, sanitized_text
from postsieve.llm.kernels import text_measures
from postsieve.llm.kernels.pieces import is_ascii_space, build_ascii_mask, split_words
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.vocabulary import Vocabulary, byte_fallbacks, library_encoder
from postsieve.operators.joins import salted_join
from postsieve.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_COLUMNS = ("chars_per_token", "byte_fallback_share", "token_entropy")
GROUP_COLUMNS = ("lang", "script")

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
ENTROPY_WINDOW = 128

# Per-script limits for prose: (minimum characters per token, maximum byte-fallback ratio).
SCRIPT_LIMITS = {
    "latin": (1.2, 0.35),
    "cyrillic": (1.2, 0.35),
    "greek": (0.7, 0.5),
    "arabic": (0.7, 0.5),
    "hebrew": (0.7, 0.5),
    "cjk": (0.45, 0.8),
    "hangul": (0.45, 0.8),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents.

    Each band extends `spreads` robust standard deviations from the group median. The tolerances set
    a minimum width, so that a small or low-variance group does not reject normal text. The script
    limits and `least_entropy` also apply, in case an entire group is low quality.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 5.0
    chars_per_token_ratios: tuple[float, float] = (0.85, 2.0)
    byte_fallback_tolerance: float = 0.1
    entropy_tolerance: float = 0.05
    least_entropy: float = 0.5
    script_limits: Mapping[str, tuple[float, float]] = field(
        default_factory=SCRIPT_LIMITS.copy
    )


def assess_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return each row's metrics, `base_failed`, `kept` and first rejection `reason`, if any.

    `bands` may come from `fit_bands` on another corpus; by default they are fitted on `docs`.
    Rows with a null or missing `lang` are grouped by script only. Null and empty texts fail the
    base rules. IDs may be null or duplicated, and texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    banded_df = _with_bands(compute_document_metrics(docs, vocabularies), rules, bands)
    reason = _rejection_reason(rules)
    return banded_df.select(
        "document.doc_id",
        *COUNT_COLUMNS,
        _fails_base_rules(rules).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "script",
        *FERTILITY_COLUMNS,
        "document",
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns.

    Rows are materialized with their metrics while the bands are fitted, to avoid shuffling text.
    Null and empty texts are dropped, and duplicate rows are kept or dropped together. Other columns
    may have any names, and empty input returns no rows.
    """
    banded_df = _with_bands(
        compute_document_metrics(docs, vocabularies, row_struct()), rules
    )
    return banded_df.filter(_rejection_reason(rules).isNull()).select("row.*")


def compute_document_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], *passthrough_cols: Column
) -> DataFrame:
    """Compute `COUNT_COLUMNS`, `script` and `FERTILITY_COLUMNS` for each document.

    Fertility metrics are averaged over the vocabularies. Words are tokenized individually, so the
    type and amount of whitespace have no effect.
    """

    def compute_block_metrics(block: pa.Array) -> Columns:
        texts = Ragged.from_arrow(block)
        words = split_words(texts, build_ascii_mask(texts.values, is_ascii_space))
        char_counts = text_measures.count_word_chars(words)
        fertility = [
            _compute_fertility_metrics(
                char_counts, library_encoder(vocabulary).apply(words), vocabulary
            )
            for vocabulary in vocabularies
        ]
        return {
            "n_words": words.codes.lengths,
            "word_chars": char_counts,
            "n_symbols": texts.count(
                build_ascii_mask(texts.values, SYMBOLS.__contains__)
            ),
            "n_dup_lines": text_measures.count_duplicate_lines(texts),
            "n_repeat_words": text_measures.count_repeated_ngram_words(
                words, REPEAT_WINDOW
            ),
            "script": text_measures.detect_dominant_scripts(texts),
            **dict(zip(FERTILITY_COLUMNS, np.mean(fertility, axis=0))),
        }

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select(
        document_key(),
        lang.cast("string").alias("lang"),
        *passthrough_cols,
        sanitized_text(),
    )
    metric_fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in FERTILITY_COLUMNS),
    ]
    return map_column(
        texts,
        "text",
        compute_block_metrics,
        ", ".join([*metric_fields, "script string"]),
    )


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit threshold bands per language and script on distinct texts that pass the base rules.

    Metrics are rounded first, so each task shuffles one bounded histogram per group.
    """
    rounded_cols = (F.round(name, 3).alias(name) for name in FERTILITY_COLUMNS)
    valid_df = metrics_df.filter(~_fails_base_rules(rules)).select(
        "document.digest", *GROUP_COLUMNS, *rounded_cols
    )
    quartiles = (
        F.percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in FERTILITY_COLUMNS
    )
    quartiles_df = valid_df.distinct().groupBy(*GROUP_COLUMNS).agg(*quartiles)

    def compute_margin(metric_quartiles: Column, tolerance: Column | float) -> Column:
        robust_stddev = (metric_quartiles[2] - metric_quartiles[0]) / 1.349
        return F.greatest(rules.spreads * robust_stddev, F.lit(tolerance))

    chars, fallback, entropy = map(F.col, FERTILITY_COLUMNS)
    min_ratio, max_ratio = rules.chars_per_token_ratios
    return quartiles_df.select(
        *GROUP_COLUMNS,
        (chars[1] - compute_margin(chars, chars[1] * (1 - min_ratio))).alias(
            "min_chars_per_token"
        ),
        (chars[1] + compute_margin(chars, chars[1] * (max_ratio - 1))).alias(
            "max_chars_per_token"
        ),
        (fallback[1] + compute_margin(fallback, rules.byte_fallback_tolerance)).alias(
            "max_byte_fallback"
        ),
        (entropy[1] - compute_margin(entropy, rules.entropy_tolerance)).alias(
            "min_token_entropy"
        ),
    )


def _with_bands(
    metrics_df: DataFrame, rules: QualityRules, bands: DataFrame | None = None
) -> DataFrame:
    metrics_df = materialize(metrics_df, "measures")
    bands = (
        materialize(fit_bands(metrics_df, rules), "bands") if bands is None else bands
    )
    return salted_join(
        metrics_df, bands, GROUP_COLUMNS, "left", spread_by=["document"], null_safe=True
    )


def _compute_fertility_metrics(
    char_counts: np.ndarray, tokens: Ragged, vocabulary: Vocabulary
) -> list[np.ndarray]:
    n_tokens = np.maximum(tokens.lengths, 1)
    n_fallbacks = tokens.count(byte_fallbacks(vocabulary)[tokens.values])
    entropy = text_measures.token_entropy(tokens, ENTROPY_WINDOW)
    return [char_counts / n_tokens, n_fallbacks / n_tokens, entropy]


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _rejection_reason(rules: QualityRules) -> Column:
    limits = F.lit(None).cast("array<double>")
    for script, bounds in rules.script_limits.items():
        limits = F.when(F.col("script") == script, F.lit(list(bounds))).otherwise(
            limits
        )
    min_entropy = F.greatest("min_token_entropy", F.lit(rules.least_entropy))
    chars, fallback, entropy = map(F.col, FERTILITY_COLUMNS)
    return (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(_fails_base_rules(rules), "repetitive")
        .when(F.col("script") == "none", "no_letters")
        .when(fallback > F.least("max_byte_fallback", limits[1]), "byte_fallback")
        .when(entropy < min_entropy, "low_token_entropy")
        .when(chars < F.greatest("min_chars_per_token", limits[0]), "too_many_tokens")
        .when(chars > F.col("max_chars_per_token"), "too_few_tokens")
    )
