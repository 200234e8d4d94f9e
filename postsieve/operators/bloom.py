"""Distributed Bloom filter over a ledger's URLs. No single machine holds the entire filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.key_filter import (
    WORDS,
    block_index,
    build_filter,
    might_contain,
)
from postsieve.operators.novelty import distinct_keys, non_null_keys

# A block and its index take 72 bytes, or 3 bytes per URL. At that load the false positive rate is
# about 1 in 7,000.
URLS_PER_BLOCK = 24


def build_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a Bloom filter over the ledger's URLs, with one row per non-empty block."""
    urls = non_null_keys(ledger)
    n_blocks = urls.count() // URLS_PER_BLOCK + 1
    blocks = build_filter(urls, F.col("job_url"), n_blocks)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("long"))


def filter_definitely_unseen(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the distinct URLs definitely absent from the filter. Seen URLs are never returned."""
    first_block = bloom_filter.select("n_blocks").first()
    url = F.col("job_url")
    if first_block is None:
        return distinct_keys(df)
    return (
        distinct_keys(df)
        .withColumn("block", block_index(url, first_block.n_blocks))
        .join(bloom_filter, "block", "left")
        .filter(~F.coalesce(might_contain(map(F.col, WORDS), url), F.lit(False)))
        .select("job_url")
    )
