"""Cluster posting titles into role families without a predefined word list or cluster count.

A *role* is a phrase used as the full title in a minimum share of the postings whose titles contain
it: "data engineer" qualifies, while "senior" and "engineer" do not. Each title is assigned to the
most frequent role it contains, so a family's name doubles as a search title for its members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.text import folded
from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import first_per_group
from postsieve.operators.settings import mark_containing
from postsieve.scratch import materialize

MIN_STANDALONE_SHARE = 0.02
PROPOSED_TITLES = 25

# Punctuation that separates a qualifier from the rest of a title. A role never spans it.
_SEPARATOR_PATTERN = r"[,;:|()\[\]\"]|\s[-–—/]\s"


def title_families(feed: DataFrame, search_titles: DataFrame) -> DataFrame:
    """Return one row per lowercased title with its `family`, `n_postings` and `is_searched`."""
    titles = (
        feed.groupBy(folded("title").alias("title"))
        .agg(F.count_distinct("posting_id").alias("n_postings"))
        .filter(F.col("title").isNotNull())
    )
    titles = materialize(titles, "titles")
    # A role must occur as a full title, so only generate n-grams of the observed title lengths.
    lengths = titles.agg(F.collect_set(F.regexp_count("title", F.lit(r"\S+")))).first()[
        0
    ]
    ngrams = titles.withColumn(
        "family", F.explode(_title_ngrams(F.col("title"), lengths))
    )
    n_standalone = F.sum(F.when(F.col("family") == F.col("title"), F.col("n_postings")))
    roles = (
        ngrams.groupBy("family")
        .agg(F.sum("n_postings").alias("reach"), n_standalone.alias("n_standalone"))
        .filter(F.col("n_standalone") >= MIN_STANDALONE_SHARE * F.col("reach"))
    )
    candidates = salted_join(ngrams, roles, ["family"], "inner", spread_by=["title"])
    top_roles = first_per_group(candidates, ["title"], [F.desc("reach"), "family"])
    assigned = titles.join(top_roles.select("title", "family"), "title", "left").select(
        "title", F.coalesce("family", "title").alias("family"), "n_postings"
    )
    terms = search_titles.select(F.lower("search_title").alias("term"))
    return mark_containing(
        assigned, "title", terms, "term", "is_searched", spread_by=["title"]
    )


def propose_titles(families: DataFrame, n: int = PROPOSED_TITLES) -> DataFrame:
    """Propose the `n` largest families as search titles, counting postings current titles miss."""
    order = [F.desc("n_postings"), "search_title"]
    n_unsearched = F.when(F.col("is_searched"), 0).otherwise(F.col("n_postings"))
    top_families = (
        families.groupBy(F.col("family").alias("search_title"))
        .agg(
            F.count("*").alias("n_titles"),
            F.sum("n_postings").alias("n_postings"),
            F.sum(n_unsearched).alias("n_unsearched"),
        )
        .orderBy(*order)
        .limit(n)
    )
    return top_families.select(
        F.row_number().over(Window.orderBy(*order)).alias("title_rank"), "*"
    )


def _title_ngrams(title: Column, lengths: list[int]) -> Column:
    """Return a title's distinct word n-grams of the given lengths."""

    def build_ngrams(tokens: Column) -> Column:
        def build_ngrams_at(_token: Column, index: Column) -> Column:
            sizes = F.lit(lengths).cast("array<int>")
            valid_sizes = F.filter(
                sizes, lambda n: n.between(1, F.size(tokens) - index)
            )
            return F.transform(
                valid_sizes, lambda n: F.array_join(F.slice(tokens, index + 1, n), " ")
            )

        return F.flatten(F.transform(tokens, build_ngrams_at))

    segments = F.transform(
        F.split(title, _SEPARATOR_PATTERN),
        lambda part: F.regexp_extract_all(part, F.lit(r"\S+"), 0),
    )
    return F.array_distinct(F.flatten(F.transform(segments, build_ngrams)))
