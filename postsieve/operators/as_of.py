"""Point-in-time ranking for many snapshots, without replicating each row for every later snapshot.

Snapshot times split the timeline into numbered periods, grouped into blocks of size 1, 2, 4 and so
on, as in a Fenwick tree. Each snapshot covers a few whole blocks, and each row belongs to a few.
Each block is ranked once and only its top rows are joined to the snapshots, even with late or
out-of-order data.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.frames import create_small_df
from postsieve.operators.ranking import top_per_group
from postsieve.operators.settings import look_up

_PERIODS_SCHEMA = "_period long, _after timestamp_ntz, _until timestamp_ntz"
_MAX_LEVELS = 64


def join_top_candidates_as_of(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    *,
    known_from: str,
    at: str,
) -> DataFrame:
    """Join each snapshot to a small superset of the top `n` rows per group as of its timestamp.

    A row is visible if its `known_from` is at or before the snapshot's `at`; null timestamps never
    match. With `m` snapshots, each gets at most `n * log2(2 * m)` rows per group, none duplicated.
    `order` must not have ties. The distinct snapshot timestamps are collected to the driver.
    """
    with_cutoff = snapshots.withColumn("_until", F.col(at).cast("timestamp_ntz"))
    cutoffs = sorted(
        end for (end,) in with_cutoff.select("_until").dropna().distinct().collect()
    )
    periods = create_small_df(
        df.sparkSession, _PERIODS_SCHEMA, zip(count(), [None, *cutoffs], cutoffs)
    )
    n_levels = max(len(cutoffs).bit_length(), 1)

    row_ts = F.col(known_from).cast("timestamp_ntz")
    day = F.greatest(
        row_ts.cast("date"), F.lit(cutoffs[0].date() if cutoffs else None).cast("date")
    )
    with_day = df.withColumn("_day", day)
    in_period = (row_ts <= F.col("_until")) & (
        F.isnull("_after") | (row_ts > F.col("_after"))
    )
    with_period = look_up(
        with_day, _explode_by_day(periods), "_day", "inner", spread_by=order
    ).filter(in_period)
    with_blocks = with_period.select(
        *df.columns, _explode_bit_prefixes(F.col("_period"), 0, n_levels)
    )
    top_rows = top_per_group(with_blocks, [*keys, "_block"], order, n, "_rank").drop(
        "_rank"
    )

    visible_blocks = _explode_bit_prefixes(F.col("_period") + 1, 1, n_levels)
    snapshot_blocks = with_cutoff.join(periods, "_until").select(
        *snapshots.columns, visible_blocks
    )
    return look_up(top_rows, snapshot_blocks, "_block", "inner", spread_by=order).drop(
        "_block"
    )


def _explode_by_day(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per `_day` it overlaps; the first gets only its end date."""
    days = F.sequence(
        F.coalesce("_after", "_until").cast("date"), F.col("_until").cast("date")
    )
    return periods.withColumn("_day", F.explode(days))


def _explode_bit_prefixes(number: Column, bit: int, n_levels: int) -> Column:
    """Emit a `_block` for each position where `number` has `bit`, keyed by level and higher bits.

    Relies on `a < b` holding if and only if there is exactly one position where `a` has 0, `b` has
    1, and all higher bits are equal.
    """
    blocks = (
        F.when(
            F.bit_get(number, F.lit(level)) == bit,
            F.shiftright(number, level + 1) * _MAX_LEVELS + level,
        )
        for level in range(n_levels)
    )
    return F.explode(F.array_compact(F.array(*blocks))).alias("_block")
