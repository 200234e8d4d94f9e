"""Test keyed table compaction using row and file counts."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postsieve.sources.batch_table import BatchTable
from postsieve.sources.keyed_table import FAN_OUT, KeyedTable, choose_target_level
from tests.helpers import Stopped, bag, table

SCHEMA = "key int, value int"


def upsert(keyed_table: KeyedTable, rows: dict, version: int) -> None:
    keyed_table.upsert(table(keyed_table.spark, SCHEMA, list(rows.items())), version)


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize("growth", [0, 1, -1])
def test_compaction_bounds_level_count_and_write_amplification(growth):
    level_sizes, n_upserted, n_written = {}, 0, 0
    for step in range(20_000):
        n_uncompacted = 20_001 + growth * step
        target = choose_target_level(level_sizes, n_uncompacted)
        level_sizes[target] = n_uncompacted + sum(
            level_sizes.pop(level, 0) for level in range(target + 1)
        )
        n_upserted = n_upserted + n_uncompacted
        n_written = n_written + level_sizes[target]
        assert len(level_sizes) <= math.log(n_upserted / n_uncompacted, FAN_OUT) + 2
    assert n_written <= n_upserted * FAN_OUT * math.log(20_000, FAN_OUT)


def test_snapshot_is_not_rewritten_until_upserts_reach_comparable_size(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    rng = random.Random(1)
    expected = dict.fromkeys(range(1000), 0)
    max_levels = 0
    upsert(keyed_table, expected, 0)
    for version in range(1, 12):
        updates = dict.fromkeys(rng.sample([None, *range(990, 1010)], 5), version)
        previous, expected = expected, expected | updates
        upsert(keyed_table, updates, version)
        layers = keyed_table.layers()
        assert layers.snapshot.version == 0 and len(layers.loose) <= 2
        if len(layers.levels) > max_levels:
            max_levels = len(layers.levels)
            assert bag(keyed_table.read()) == Counter(expected.items())
            assert bag(keyed_table.read(SCHEMA, before=version)) == Counter(
                previous.items()
            )
    assert max_levels > 1 and count_stored_rows(tmp_path) < 1100
    assert len(list(tmp_path.glob("changes/v*"))) == 3

    for version, updates in enumerate(
        [dict.fromkeys(range(300), -1), {None: None}], 12
    ):
        expected |= updates
        upsert(keyed_table, updates, version)
    assert keyed_table.layers().snapshot.version == keyed_table.latest_version() == 13
    assert not keyed_table.layers().changes and bag(keyed_table.read()) == Counter(
        expected.items()
    )


def test_upsert_interrupted_during_compaction_can_be_retried_with_different_rows(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for version, updates in enumerate(
        [dict.fromkeys(range(100), 0), {1: 1, 2: 1}, {2: 2}]
    ):
        expected |= updates
        upsert(keyed_table, updates, version)
    original_record = BatchTable._record

    def fail_on_level_commit(batch_table: BatchTable, sizes: dict[int, int]) -> None:
        if sizes and "/levels/" in batch_table.path:
            raise Stopped
        original_record(batch_table, sizes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(BatchTable, "_record", fail_on_level_commit)
        upsert(keyed_table, {3: 3}, 3)
    assert not keyed_table.layers().levels
    assert bag(keyed_table.read()) == Counter((expected | {3: 3}).items())

    for updates in ({4: 4}, {2: 5}):
        upsert(keyed_table, updates, 3)
        assert keyed_table.layers().levels and bag(keyed_table.read()) == Counter(
            (expected | updates).items()
        )
