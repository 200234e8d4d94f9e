"""Entity resolution for job openings with reworded titles and company name variants.

Labels come from the feed itself: postings that share an apply link are the same opening. The model
uses them to learn stop words (words often added or dropped in rewording) and to select reliable
*rules*. A rule matches postings that are equal on a set of columns. Equality is transitive, so
linking each posting to the first in its block loses no matches and scales linearly with the feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import folded, words
from postsieve.operators.cleaning import distinct_postings
from postsieve.operators.components import connected_components, build_star_edges
from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import first_per_group
from postsieve.scratch import materialize

Rule = tuple[str, ...]

# Candidate match rules. Salaries are round numbers, so without a date they link unrelated openings.
RULES: tuple[Rule, ...] = (
    ("location", "description"),
    ("company_core", "description"),
    ("title_core", "description"),
    ("location", "company_core", "description"),
    ("location", "company_core", "title_core"),
    ("location", "company_core", "title_core", "date_posted"),
    ("location", "company_core", "title_core", "job_type"),
    ("location", "title_core", "salary", "date_posted"),
)
MIN_SCORE = 0.75

# A stop word is added or dropped in at least this share of the reworded openings that contain it.
MIN_STOP_WORD_SHARE = 0.25
MIN_STOP_WORD_OPENINGS = 3

_TEXT_FIELDS = ("title", "company")


def match_reworded(feed: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Assign each distinct posting an `opening_id`, the lowest `posting_id` in its cluster.

    `opening_title` and `opening_company` come from that canonical posting, and `is_reworded` flags
    postings whose wording differs from it. Cluster membership does not depend on posting ids.
    """
    postings = materialize(distinct_postings(_extract_match_features(feed)), "postings")
    postings = materialize(
        _with_core_hashes(postings, _find_stop_words(postings)), "postings"
    )
    match_rules = [
        rule for rule, score in score_rules(postings).items() if score >= min_score
    ]

    members = postings.select(
        F.col("posting_id").alias("a"), _blocking_keys([("link",), *match_rules])
    )
    labels = connected_components(build_star_edges(members.dropna(), ["rule", "block"]))
    labelled = postings.join(
        labels.withColumnRenamed("node", "posting_id"), "posting_id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "posting_id"))
    output_cols = ["posting_id", "job_url", *_TEXT_FIELDS]
    labelled = materialize(
        labelled.select(*output_cols, "wording", "label"), "openings"
    )

    canonical = first_per_group(labelled, ["label"], ["posting_id"]).select(
        "label",
        F.col("posting_id").alias("opening_id"),
        *(F.col(name).alias(f"opening_{name}") for name in (*_TEXT_FIELDS, "wording")),
    )
    return salted_join(
        labelled, canonical, ["label"], "inner", spread_by=["posting_id"]
    ).select(
        *output_cols,
        "opening_id",
        *(f"opening_{name}" for name in _TEXT_FIELDS),
        (F.col("wording") != F.col("opening_wording")).alias("is_reworded"),
    )


def score_rules(postings: DataFrame) -> dict[Rule, float]:
    """Score each rule that has examples by how often its reworded matches share an apply link.

    An opening gets new links over time, so even a perfect rule has a rate below 1. Rates are
    therefore normalised by the maximum (Elkan and Noto, 2008), after smoothing to penalise rules
    with few examples. Pair counts are derived from group sizes without generating the pairs.
    """
    linked = postings.select("link", "wording", _blocking_keys(RULES)).dropna()
    keys = ["rule", "block"]
    groups = [keys, [*keys, "link"], [*keys, "wording"], [*keys, "link", "wording"]]
    sizes = linked.groupingSets(groups, *groups[-1]).agg(
        F.count("*").cast("double").alias("n")
    )
    reworded_pairs = (
        F.when(F.col("wording").isNull(), 1).otherwise(-1) * F.col("n") ** 2
    )
    per_block = sizes.groupBy(*keys).agg(
        F.sum(F.when(F.col("link").isNotNull(), reworded_pairs)).alias("n_sharing"),
        F.sum(F.when(F.col("link").isNull(), reworded_pairs)).alias("n_pairs"),
    )
    rate = F.round(F.sum(F.col("n_sharing") / F.col("n_pairs")) / (F.count("*") + 2), 6)
    rates = dict(per_block.filter("n_pairs > 0").groupBy("rule").agg(rate).collect())
    max_rate = max(rates.values(), default=0)
    return {
        RULES[rule]: rate / max_rate for rule, rate in sorted(rates.items()) if max_rate
    }


def _extract_match_features(feed: DataFrame) -> DataFrame:
    """Select the features used to match postings, hashing long values."""

    def hash_non_empty(text: Column) -> Column:
        return F.when(text != "", F.xxhash64(text))

    return feed.select(
        "posting_id",
        "job_url",
        *_TEXT_FIELDS,
        *(
            F.sort_array(F.array_distinct(words(name))).alias(f"{name}_words")
            for name in _TEXT_FIELDS
        ),
        F.xxhash64(*map(folded, _TEXT_FIELDS)).alias("wording"),
        hash_non_empty(F.col("apply_url")).alias("link"),
        hash_non_empty(F.trim("description")).alias("description"),
        hash_non_empty(folded("location")).alias("location"),
        "salary",
        "job_type",
        "date_posted",
    )


def _tokenize_fields(postings: DataFrame, *id_cols: str) -> DataFrame:
    fields = [F.col(f"{name}_words").alias(name) for name in _TEXT_FIELDS]
    variants = postings.unpivot(list(id_cols), fields, "field", "words")
    return variants.filter("size(words) > 0").distinct()


def _find_stop_words(postings: DataFrame) -> DataFrame:
    """Return the (`field`, `word`) pairs that often vary between postings of the same opening."""
    keys = ["link", "field"]
    variants = _tokenize_fields(postings.filter("link IS NOT NULL"), "link")
    variant_counts = variants.groupBy(*keys).agg(F.count("*").alias("n_wordings"))
    reworded = variant_counts.filter(F.col("n_wordings") > 1)
    stop_words = (
        salted_join(variants, reworded, keys, "inner", spread_by=["words"])
        .withColumn("word", F.explode("words"))
        .groupBy(*keys, "word")
        .agg((F.count("*") < F.max("n_wordings")).alias("varies"))
        .groupBy("field", "word")
        .agg(F.count("*").alias("n_openings"), F.count_if("varies").alias("n_varied"))
        .filter(F.col("n_varied") >= MIN_STOP_WORD_OPENINGS)
        .filter(F.col("n_varied") >= MIN_STOP_WORD_SHARE * F.col("n_openings"))
    )
    return materialize(stop_words.select("field", "word"), "filler")


def _with_core_hashes(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add hashes of the title and company words, excluding stop words; null if no words remain."""
    tokens = _tokenize_fields(postings).select(
        "field", F.xxhash64("words").alias("_words"), F.explode("words").alias("word")
    )
    core_tokens = salted_join(
        tokens, stop_words, ["field", "word"], "left_anti", spread_by=["_words"]
    )
    hashes = core_tokens.groupBy("field", "_words").agg(
        F.bit_xor(F.xxhash64("word")).alias("core")
    )
    hashes = materialize(hashes, "cores")
    for name in _TEXT_FIELDS:
        field_hashes = (
            hashes.filter(F.col("field") == name)
            .drop("field")
            .toDF("_words", f"{name}_core")
        )
        keyed = postings.withColumn("_words", F.xxhash64(f"{name}_words")).drop(
            f"{name}_words"
        )
        postings = salted_join(
            keyed, field_hashes, ["_words"], "left", spread_by=["posting_id"]
        )
    return postings.drop("_words")


def _blocking_keys(rules: Sequence[Rule]) -> Column:
    """Explode into a `rule` index and a `block` hash of its columns (null if any is null)."""

    def build_key(rule: Rule) -> Column:
        all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in rule))
        return F.when(all_non_null, F.xxhash64(*rule))

    return F.posexplode(F.array(*map(build_key, rules))).alias("rule", "block")
