"""Deduplicate job openings across URLs, covering tracking variants, copies and repost chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import canonical_url, content_key
from postsieve.operators.cleaning import clean_runs, distinct_postings
from postsieve.operators.components import connected_components, build_star_edges
from postsieve.operators.joins import salted_join
from postsieve.operators.novelty import distinct_keys, mark_novelty, new_postings
from postsieve.operators.ranking import aggregate_by, first_per_group
from postsieve.operators.unions import url_membership
from postsieve.scratch import materialize


def url_variant_groups(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return canonical URLs that have multiple variants across the results and the ledger."""
    urls = url_membership(in_results=results, in_ledger=ledger)
    return aggregate_by(
        urls.withColumn("canonical_url", canonical_url("job_url")),
        ["canonical_url"],
        F.count("*").alias("n_variants"),
        F.count_if("in_ledger").alias("n_in_ledger"),
        F.min("job_url").alias("first_variant"),
    ).filter(F.col("n_variants") > 1)


def new_by_canonical_url(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `canonical_url` and use it as the key for `new_postings`."""
    key_cols = {"canonical_url": canonical_url("job_url")}
    return new_postings(
        results.withColumns(key_cols), ledger.withColumns(key_cols), "canonical_url"
    )


def new_by_content(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the `new_postings` whose company, title and location match no earlier batch row."""
    flagged = mark_novelty(clean_runs(results), ledger).withColumn(
        "_content", content_key()
    )
    # Give each row with an incomplete content key its own group so it is not deduplicated.
    keyed = flagged.withColumn(
        "_alone", F.when(F.col("_content").isNull(), F.col("seq"))
    )
    deduplicated = first_per_group(keyed, ["_content", "_alone"], ["run_id", "seq"])
    return deduplicated.filter("is_new").select(*results.columns)


def duplicate_clusters(feed: DataFrame) -> DataFrame:
    """Return each URL in the feed with its cluster's minimum URL and URL count.

    URLs are linked by a shared apply URL or by the same company, title and location. A cluster is
    a connected component of the resulting graph.
    """
    urls = (
        _drop_null_urls(feed)
        .groupBy("job_url")
        .agg(F.min("posting_id").alias("posting_id"))
    )
    members = materialize(_with_cluster(urls, feed).drop("posting_id"), "clusters")
    stats = members.groupBy("cluster").agg(
        F.min("job_url").alias("cluster_url"), F.count("*").alias("cluster_size")
    )
    return salted_join(
        members, stats, ["cluster"], "inner", spread_by=["job_url"]
    ).drop("cluster")


def unseen_openings(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first dated row and `n_urls` for each cluster with no URL in the ledger."""
    dated_id = F.when(F.col("date_posted").isNotNull(), F.col("posting_id"))
    urls = _drop_null_urls(feed).groupBy("job_url")
    urls = urls.agg(
        F.min("posting_id").alias("posting_id"), F.min(dated_id).alias("dated_id")
    )
    flagged = urls.join(
        distinct_keys(ledger).withColumn("seen", F.lit(True)), "job_url", "left"
    )
    new_clusters = (
        _with_cluster(flagged, feed)
        .groupBy("cluster")
        .agg(
            F.min("dated_id").alias("posting_id"),
            F.count("*").alias("n_urls"),
            F.count("seen").alias("n_seen"),
        )
        .filter(F.col("n_seen") == 0)
    )
    return distinct_postings(feed).join(
        new_clusters.select("posting_id", "n_urls"), "posting_id"
    )


def _drop_null_urls(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("job_url").isNotNull())


def _with_cluster(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each posting's `cluster`. Nodes are posting IDs, which are much smaller than URLs."""
    labels = connected_components(_build_edges(feed)).withColumnRenamed(
        "node", "posting_id"
    )
    labelled = postings.join(labels, "posting_id", "left")
    return labelled.withColumn("cluster", F.coalesce("label", "posting_id")).drop(
        "label"
    )


def _build_edges(feed: DataFrame) -> DataFrame:
    match_keys = F.array(
        "job_url", F.nullif("apply_url", F.lit("")), F.to_json(content_key())
    )
    exploded = (
        _drop_null_urls(feed)
        .select("posting_id", F.posexplode(match_keys))
        .toDF("a", "kind", "clue")
    )
    return build_star_edges(exploded.dropna(), ["kind", "clue"])
