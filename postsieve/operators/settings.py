"""Join and filter a large table using a settings table, such as titles, sites or runs.

Settings tables are usually small. Each operator checks the size and inlines or broadcasts a small
table to avoid shuffling the large side. Larger tables fall back to an equivalent distributed join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postsieve.frames import fits_broadcast
from postsieve.operators.joins import join_on, salted_join
from postsieve.operators.ranking import first_per_group, number_rows
from postsieve.scratch import materialize_with_metrics

MAX_INLINE_ROWS = 512
MAX_BROADCAST_ROWS = 100_000
# Each term is indexed by an n-gram of the largest width that does not exceed its length.
NGRAM_WIDTHS = (16, 8, 4, 2, 1, 0)

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _to_array_literal(settings: DataFrame) -> Column | None:
    """Return all rows as a literal array of structs, or None if there are too many to inline."""
    json_rows = settings.select(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)).take(
        MAX_INLINE_ROWS + 1
    )
    if len(json_rows) > MAX_INLINE_ROWS:
        return None
    json_array = "[" + ",".join(row_json for (row_json,) in json_rows) + "]"
    return F.from_json(
        F.lit(json_array), ArrayType(settings.schema), _LOSSLESS_JSON_OPTIONS
    )


def cross_join_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join `rows` with `settings`, whose rows are expected to be distinct."""
    settings_literal = _to_array_literal(settings)
    if settings_literal is not None:
        return rows.select("*", F.inline(settings_literal))
    numbered = number_rows(settings, settings.columns, "_setting")
    setting_ids = F.sequence(F.lit(1), F.lit(numbered.count()))
    exploded = rows.withColumn("_setting", F.explode(setting_ids))
    return exploded.join(numbered, "_setting").drop("_setting")


def look_up(
    rows: DataFrame, settings: DataFrame, on: str, how: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Join to a narrow `settings` table, using a broadcast join if small, else a salted join."""
    limit = MAX_BROADCAST_ROWS
    if fits_broadcast(settings) or settings.limit(limit + 1).count() <= limit:
        return join_on(rows, F.broadcast(settings), [on], how)
    return salted_join(rows, settings, [on], how, spread_by=spread_by)


def filter_by_settings(
    rows: DataFrame, settings: DataFrame, on: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose `on` value is in `settings`. A short list is pushed down to the scan."""
    allowed_keys = settings.select(on)
    head = allowed_keys.take(MAX_INLINE_ROWS + 1)
    if len(head) <= MAX_INLINE_ROWS:
        return rows.filter(F.col(on).isin([value for (value,) in head]))
    return salted_join(
        rows, allowed_keys.distinct(), [on], "left_semi", spread_by=spread_by
    )


def contains_join(
    rows: DataFrame, text: str, terms: DataFrame, term: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to every row of `terms` whose `term` is a literal substring of its `text`.

    Large term tables use an inverted index to avoid comparing every pair. Each term is indexed by
    its rarest n-gram, and each distinct text is checked only against terms indexed by its n-grams.
    """
    terms_literal = _to_array_literal(terms)
    if terms_literal is not None:
        return rows.select("*", F.inline(terms_literal)).filter(
            F.col(text).contains(F.col(term))
        )

    index, widths = _index_by_rarest_ngram(terms, term)
    probes = rows.select(text).distinct().withColumn("_width", F.explode(widths))
    candidates = look_up(
        _explode_ngrams(probes, text), index, "_gram", "inner", spread_by=[text]
    )
    matches = candidates.filter(F.col(text).contains(F.col(term))).drop(
        "_width", "_gram"
    )
    return salted_join(rows, matches, [text], "inner", spread_by=spread_by)


def _index_by_rarest_ngram(terms: DataFrame, term: str) -> tuple[DataFrame, Column]:
    """Return the terms keyed by their rarest `_gram`, and the widths used. Longer n-grams are rarer."""
    ngram_width = F.coalesce(
        *(F.when(F.length(term) >= width, width) for width in NGRAM_WIDTHS)
    )
    ngrams = _explode_ngrams(
        terms.select(term).distinct().withColumn("_width", ngram_width), term
    )
    counts = ngrams.groupBy("_gram").count()
    ngrams_with_counts = salted_join(
        ngrams, counts, ["_gram"], "inner", spread_by=[term], counts=counts
    )
    rarest_ngrams = first_per_group(
        ngrams_with_counts, [term], ["count", "_gram"]
    ).drop("count")
    index = join_on(terms, rarest_ngrams, [term], "inner")
    index, metrics = materialize_with_metrics(
        index, "terms", widths=F.collect_set("_width")
    )
    return index.drop("_width"), F.lit(metrics["widths"]).cast("array<int>")


def _explode_ngrams(rows: DataFrame, text: str) -> DataFrame:
    """Explode `text` into one row per distinct n-gram of `_width` characters, hashed as `_gram`."""
    last_start = F.length(text) - F.col("_width") + 1
    starts = F.sequence(F.lit(1), last_start)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.substring(text, start, "_width"))
    )
    return rows.filter(last_start >= 1).withColumn(
        "_gram", F.explode(F.array_distinct(ngram_hashes))
    )


def mark_containing(
    rows: DataFrame,
    text: str,
    terms: DataFrame,
    term: str,
    flag_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a boolean `flag_col` that is true if `text` contains any `term` as a literal substring."""
    terms = terms.select(term)
    terms_literal = _to_array_literal(terms)
    if terms_literal is not None:
        has_match = F.exists(
            terms_literal, lambda entry: F.col(text).contains(entry[term])
        )
        return rows.withColumn(flag_col, F.col(text).isNotNull() & has_match)
    texts = rows.select(text).distinct()
    matched_texts = (
        contains_join(texts, text, terms, term, spread_by=[text])
        .select(text)
        .distinct()
    )
    flagged = salted_join(
        rows,
        matched_texts.withColumn(flag_col, F.lit(True)),
        [text],
        "left",
        spread_by=spread_by,
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())
