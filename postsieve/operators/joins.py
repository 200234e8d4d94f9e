"""Join helpers for skewed keys.

A sponsored URL, a null URL, a large city or a weekly run can each account for a third of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.frames import fits_broadcast
from postsieve.operators.key_filter import (
    WORDS,
    block_index,
    build_filter,
    might_contain,
)

ROWS_PER_SLICE = 10_000
MAX_SLICES = 20_000
# Limits the hot-key broadcast, which holds two numbers per key. Any key ranked below this limit
# accounts for under 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Limits the broadcast of a small batch's key hashes to 6 MB. The driver collects them and builds a
# hash table of about 50 bytes per key, over thirty times the per-key size of a Bloom filter.
MAX_NARROWING_KEYS = 100_000
# Limits the broadcast of a larger batch's Bloom filter to 36 MB. With KEYS_PER_BLOCK keys per
# 72-byte block, the false positive rate is under 1%.
MAX_FILTERED_KEYS = 24_000_000
KEYS_PER_BLOCK = 48


def join_on(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name, preserving the column order of `rows`."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if null_safe
            else F.col(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by the join keys of `rows`, if there are few enough to broadcast.

    An anti or left join cannot broadcast its left side, however small. After prefiltering, joining
    a small batch to a huge table scans that table but avoids shuffling all of it. `rows` should be
    cheap to count. Small key sets are broadcast as hashes and larger ones as a Bloom filter. False
    positives are possible, but matching rows are never dropped.
    """
    if fits_broadcast(table) or (n_rows := rows.count()) > MAX_FILTERED_KEYS:
        return table
    key_hash = _hash_join_key(on, like=rows)
    if n_rows > MAX_NARROWING_KEYS:
        return _apply_bloom_filter(table, rows, key_hash, n_rows // KEYS_PER_BLOCK + 1)
    broadcast_hashes = F.broadcast(rows.select(key_hash.alias("_key_hash")))
    return table.join(broadcast_hashes, key_hash == F.col("_key_hash"), "left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
    counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `rows`.

    Salting is skipped if `lookup` can be broadcast. Otherwise a pre-aggregated count identifies the
    hot keys. Each gets a number of salt buckets proportional to its row count, and its `lookup`
    rows are replicated once per bucket. `spread_by` names columns that distinguish rows with the
    same key. The salt is derived from them, so it is deterministic across task retries. To reuse
    existing row counts, pass the keys and their `count` as `counts`.

    `rows` is never broadcast. By default Spark may broadcast either side of an inner join, and it
    estimates the size of exploded data from the row count before the explode. For the same reason,
    set `may_broadcast=False` if `lookup` is exploded.
    """
    if may_broadcast and fits_broadcast(lookup):
        return join_on(rows, F.broadcast(lookup), on, how, null_safe=null_safe)

    key_hash = _hash_join_key(on, like=rows)
    n_buckets = F.least(F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(MAX_SLICES))
    if counts is None:
        key_counts = rows.groupBy(key_hash.alias("_key_hash")).count()
    else:
        key_counts = counts.select(key_hash.alias("_key_hash"), "count")
    hot_keys = (
        key_counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", n_buckets.alias("_n_slices"))
    )
    buckets_per_key = F.coalesce("_n_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", key_hash)
        with_bucket_counts = hashed.join(F.broadcast(hot_keys), "_key_hash", "left")
        return with_bucket_counts.withColumn("_salt", salt).drop("_n_slices")

    salted = add_salt(rows, F.pmod(F.xxhash64(*spread_by), buckets_per_key))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), buckets_per_key - 1)))
    if how == "inner" or not may_broadcast:
        salted = salted.hint("merge")
    joined = join_on(
        salted, replicated, ["_key_hash", "_salt", *on], how, null_safe=null_safe
    )
    return joined.drop("_key_hash", "_salt")


def _apply_bloom_filter(
    table: DataFrame, rows: DataFrame, key_hash: Column, n_blocks: int
) -> DataFrame:
    """Filter `table` with a Bloom filter built from the keys of `rows`."""
    key = F.col("_key_hash")
    blocks = build_filter(rows.select(key_hash.alias("_key_hash")), key, n_blocks)
    blocks = F.broadcast(blocks.toDF(*(f"_{name}" for name in blocks.columns)))
    words = (F.col(f"_{word}") for word in WORDS)
    condition = (block_index(key, n_blocks) == F.col("_block")) & might_contain(
        words, key
    )
    hashed = table.withColumn("_key_hash", key_hash)
    return hashed.join(blocks, condition, "left_semi").drop("_key_hash")


def _hash_join_key(key: Sequence[str], like: DataFrame) -> Column:
    """Hash the join key, cast to the types in `like` so equal `int` and `long` values match."""
    dtypes = dict(like.dtypes)
    return F.expr(
        f"xxhash64({', '.join(f'CAST(`{name}` AS {dtypes[name]})' for name in key)})"
    )
