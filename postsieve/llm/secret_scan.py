"""Secret detection: high-recall regexes find candidates, and a random forest drops false positives.

The forest is trained with Spark ML and then compiled to a single SQL expression. Scanning and
redaction are therefore a projection that runs in the JVM, with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.documents import row_struct, sanitized_text, replace_text
from postsieve.llm.secret_examples import DICTIONARY
from postsieve.llm.spans import (
    CONTEXT_CHARS,
    any_of,
    bind,
    find_spans,
    merge_spans,
    replace_spans,
)
from postsieve.llm.training import bounded_sample
from postsieve.scratch import materialize

REDACTION_MARKER = "<SECRET>"

# Match a private key through its END line, regardless of its contents. For a truncated key, match
# the header lines and Base64 body, allowing escaped line breaks.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
    r"|(?:[A-Z][A-Za-z-]{0,30}+: [^\n\\]*+|[\w+/=]++|\s++|\\[rn/])*+)"
)
# Any long token that contains a digit or an internal uppercase letter.
_TOKEN = (
    r"(?:(?<![\w+/-])(?!(?<=:)//)|(?<=://))(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]|AKIA))"
    r"[\w+/-]++(?:\.[\w-]{8,}+)*+(?:={1,2}+(?![\w+/-]))?"
)

# A value of any length that is assigned to, or follows, a name containing a credential keyword.
_SECRET_KEYWORD = "(?i:pass|pwd|key|token|secret|bearer|credential|auth)"
_ASSIGNMENT_OPERATOR = r"""["']?+\]?+[ \t]*+(?::=|=>|=(?!=)|:(?![/:]))[ \t]*+"""
_AUTH_SCHEME = r"""(?:(?i:bearer|basic|token) (?=[^\s"'`]))?+"""
_PROSE_SEPARATOR = r"\s++(?:(?i:is):?\s++)?+"
_NO_VALUE = (
    rf"""[(\[=:]|\w*?{_SECRET_KEYWORD}[a-zA-Z_]{{0,{CONTEXT_CHARS}}}+["']?[\s=:]"""
)
_QUOTED_VALUE = r""""(?:[^"\\\n]++|\\.)++"|'(?:[^'\\\n]++|\\.)++'|`[^`\n]++`"""
_UNQUOTED_VALUE = r"""["'`]?+(?:[^\s"'`,;&]++|[,;&](?![\s"'`]|\w++=|\z))++"""
_KEYWORD_ASSIGNMENT = (
    rf"(?<!\w)(?=\w*?{_SECRET_KEYWORD})\w++(?:{_ASSIGNMENT_OPERATOR}{_AUTH_SCHEME}|{_PROSE_SEPARATOR}(?!{_NO_VALUE}))"
    rf"(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
)
_URL_USER = r"://[^\s/:@]*+:"

# Match these two patterns separately, so that a non-secret value cannot mask an overlapping key.
_FORMAT_CANDIDATE = f"{_PRIVATE_KEY}|{_TOKEN}"
_CONTEXT_CANDIDATE = rf"{_KEYWORD_ASSIGNMENT}|{_URL_USER}[^\s/@]++(?=@)"
# The part of a `_CONTEXT_CANDIDATE` match that precedes the value.
_VALUE_PREFIX = rf"""^(?:{_URL_USER}|\w++(?:{_ASSIGNMENT_OPERATOR}|{_PROSE_SEPARATOR})["'`]?+{_AUTH_SCHEME})"""

# The last word of a tokenized identifier indicates a password, a credential or a non-secret key.
_PASSWORD_NAME = (
    rf"(?:passw(?:or)?[dt]|passphrase|\b(?:pass|pwd|secret))\W+(?:is\W+)?|{_URL_USER}"
)
_CREDENTIAL_NAME = r"\b(?:(?:api|access|auth|secret|private)?(?:key|token)|bearer|credentials?|auth(?:orization)?)"
_NON_SECRET_QUALIFIERS = any_of(
    "sort primary foreign partition public cache row map pad bos eos unk".split()
)
_PLACEHOLDER = any_of(
    "your here enter password passphrase must invalid required todo none".split()
)
_TEMPLATE = r"\$\{|\{\{|^(?:<.*>|\{.*\}|\[.*\]|%\(?\w*\)?s|\$[A-Z_]+|\$\(.*)$"
_CODE = r"^[A-Za-z_]\w*+(?:[(\[]|(?:\.[A-Za-z_]\w*+)++(?:[()\[]|$))"

# Key prefixes used by well-known providers.
_PROVIDER_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abp]-|eyJ|-----B)"
_NON_SECRET_KEYWORD = any_of(
    "commit sha1 sha256 sha512 md5 hash checksum digest etag id uuid version".split()
)
_SAMPLE_KEYWORD = any_of("example dummy fake sample placeholder".split())


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL, with the dictionary used to compute its features.

    Each tree is a SQL expression over the feature array `f` that evaluates to 0 or 1.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def of(
        cls, forest: RandomForestClassificationModel, dictionary: Sequence[str]
    ) -> Self:
        """Compile a forest fitted on the output of `build_training_set` to SQL."""
        tree_lines = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(tuple(map(_tree_to_sql, tree_lines)), tuple(dictionary))

    def score_of(self, features: str) -> str:
        """Return SQL for the fraction of trees that classify a feature array as a secret."""
        votes = " + ".join(self.trees)
        return f"transform(array({features}), f -> ({votes}) / {len(self.trees)})[0]"


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    n_trees: int = 21,
    max_depth: int = 11,
    max_findings: int = 100_000,
) -> SecretModel:
    """Train the random forest on labelled findings.

    `findings` has `value`, its `before` and `after` context, `path` and `is_secret`. At most
    `max_findings` rows are used. Rows without a value or a label are dropped, and a `ValueError`
    is raised if none remain.
    """
    training_df = build_training_set(findings, dictionary, max_findings)
    if training_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=1
    ).fit(training_df.select(array_to_vector("f").alias("features"), "label"))
    return SecretModel.of(forest, dictionary)


def build_training_set(
    findings: DataFrame, dictionary: Sequence[str], limit: int
) -> DataFrame:
    """Return features `f` and `label` for up to `limit` findings that have a value and a label."""
    columns = ["value", "before", "after", "path"]
    # Materialize first: Spark inlines computed column expressions into each filter on them, and for
    # synthetic findings the generated code would exceed the JVM method size limit.
    findings = materialize(findings.select(*columns, "is_secret"), "findings")
    labelled_df = findings.filter(
        (F.length("value") > 0) & F.col("is_secret").isNotNull()
    )
    return bounded_sample(
        labelled_df.fillna("", columns), F.xxhash64(*columns), limit
    ).select(
        _extract_features(*map(F.col, columns), dictionary).alias("f"),
        F.col("is_secret").cast("double").alias("label"),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `n_candidates`, detected `secrets` and redacted `text`.

    Each secret has a `start`, an `end` and a `score` (the fraction of positive tree votes) of at
    least `threshold`. Overlapping secrets are merged. Texts and values may have any length.

    Null text and a null or missing path are treated as empty. IDs may be null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    scanned_df = _detect_secrets(docs, model, path_column, threshold)
    return scanned_df.select(
        "row.doc_id", "n_candidates", "secrets", F.col("new_text").alias("text")
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets with `REDACTION_MARKER` and update `n_chars`, keeping all rows and columns.

    Rows without secrets are unchanged, so null text stays null. Duplicate rows are preserved, other
    columns may have any names, and empty input returns no rows.
    """
    return replace_text(_detect_secrets(docs, model, path_column, threshold))


def _detect_secrets(
    docs: DataFrame, model: SecretModel, path_column: str, threshold: float
) -> DataFrame:
    path = (
        F.concat_ws("", F.col(path_column))
        if path_column in docs.columns
        else F.lit("")
    )

    def build_candidate(span: Column, prefix: Column) -> Column:
        """Build a candidate from the value between a match's `prefix` and any closing quote."""

        def featurize(parts: Column) -> Column:
            value = parts["value"]
            start = span["start"] + F.length(prefix)
            features = _extract_features(
                value, parts["before"], span["after"], path, model.dictionary
            )
            end = start + F.length(value)
            return F.struct(start.alias("start"), end.alias("end"), features.alias("f"))

        value = F.regexp_replace(
            F.substr(span["value"], F.length(prefix) + 1), r"""["'`]\z""", ""
        )
        before = F.concat(span["before"], prefix)
        return bind(F.struct(value.alias("value"), before.alias("before")), featurize)

    format_matches, context_matches = (
        find_spans(sanitized_text(), pattern)
        for pattern in (_FORMAT_CANDIDATE, _CONTEXT_CANDIDATE)
    )
    candidates = F.concat(
        F.transform(format_matches, lambda span: build_candidate(span, F.lit(""))),
        F.transform(
            context_matches,
            lambda span: build_candidate(
                span, F.regexp_extract(span.value, _VALUE_PREFIX, 0)
            ),
        ),
    )
    score_sql = model.score_of("c.f")
    scored_candidates = F.expr(
        f"transform(candidates, c -> struct(c.start, c.end, {score_sql} AS score))"
    )
    secrets = merge_spans(
        F.filter("scored", lambda candidate: candidate["score"] >= threshold)
    )
    text = F.coalesce("row.text", F.lit(""))
    n_candidates = F.size(F.array_distinct("scored.start")).cast("long")
    return (
        docs.select(row_struct(), candidates.alias("candidates"))
        .select("row", scored_candidates.alias("scored"))
        .select("row", n_candidates.alias("n_candidates"), secrets.alias("secrets"))
        .withColumn(
            "new_text",
            replace_spans(text, F.col("secrets"), lambda _: F.lit(REDACTION_MARKER)),
        )
    )


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.greatest(F.length(value), F.lit(1))

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def matched_char_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    transition_features = [
        matches_per_char("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        matches_per_char("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        matches_per_char("(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])"),
        matches_per_char(r"(.)(?=\1)"),
    ]
    char_ratios = [
        matched_char_ratio(char_class)
        for char_class in ("[0-9]", "[A-Z]", "[a-z]", "[^a-zA-Z0-9]", " ", "[_/.-]")
    ]
    format_patterns = (
        _PROVIDER_PREFIX,
        _TEMPLATE,
        _CODE,
        f"(?i)(?<![a-z]){_PLACEHOLDER}(?![a-z0-9])",
    )
    format_features = [*char_ratios, *map(value.rlike, format_patterns)]
    path_features = [
        path.rlike("(?i)test|example|sample|fixture|mock|docs?/|readme"),
        path.rlike(
            r"(?i)\.env|config|secret|credential|\.(?:ya?ml|ini|properties|pem)$"
        ),
    ]

    def extract_context_features(preceding_words: Column) -> Column:
        suffix_patterns = (
            _PASSWORD_NAME,
            rf"{_CREDENTIAL_NAME}\W+(?:(?:is|basic)\W+)?",
            rf"\b(?:{_NON_SECRET_QUALIFIERS}\W*(?:key|token)|{_NON_SECRET_KEYWORD})\W+",
            rf"{_SAMPLE_KEYWORD}\W\w*\W*",
            r"[=:]\W*",
            "[\"'`]",
        )
        flags = [
            preceding_words.rlike(rf"(?:{suffix})\z") for suffix in suffix_patterns
        ]
        flags += [preceding_words.rlike(rf"{_PASSWORD_NAME}|{_CREDENTIAL_NAME}\b")]
        return F.array(
            *flags, after.rlike(rf"(?i)^\W*(?:is an? )?{_SAMPLE_KEYWORD}")
        ).cast("array<double>")

    # Split identifiers into words, so that `apiKey` matches as a key name and `keyboard` does not.
    preceding_words = F.lower(
        F.regexp_replace(before, r"\s{2,}|_|(?<=[a-z0-9])(?=[A-Z])", " ")
    )
    dictionary_coverage = matched_char_ratio(
        f"(?i){any_of(map(re.escape, dictionary))}"
    )
    features = [
        length,
        dictionary_coverage,
        *transition_features,
        *format_features,
        *path_features,
    ]
    return F.concat(
        F.array(*(feature.cast("double") for feature in features)),
        bind(preceding_words, extract_context_features),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a Spark ML tree's nested `If (...)`, `Else (...)` and `Predict: ...` lines to SQL."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line)):
        return str(round(float(line.removeprefix("Predict:"))))
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"IF(f[{split[1]}] <= {split[2]}D, {left}, {right})"
