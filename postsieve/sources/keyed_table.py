"""A Parquet table with one row per key and support for upserts.

Rows are stored in layers, where newer layers override matching keys in older ones: a snapshot,
then progressively smaller levels of compacted changes, then the uncompacted changes. A level or
snapshot is rewritten only when later changes reach a comparable size. Small upserts therefore
never rewrite a large table, and a read opens a logarithmic number of layers.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import filesystem
from postsieve.operators.joins import join_on
from postsieve.operators.ranking import first_per_group
from postsieve.operators.unions import union_by_name
from postsieve.sources.batch_table import BatchTable

# Row capacity ratio between adjacent levels. The snapshot is rewritten once its row count is at
# most this many times the total row count of the changes.
FAN_OUT = 4


class Layer(NamedTuple):
    """One version of the data in one of a keyed table's directories."""

    table: BatchTable
    version: int
    n_rows: int


class TableState(NamedTuple):
    """A table's optional `snapshot`, `levels` by number, and uncompacted (`loose`) changes."""

    snapshot: Layer | None
    levels: dict[int, Layer]
    loose: list[Layer]

    @property
    def changes(self) -> list[Layer]:
        return [*self.levels.values(), *self.loose]


def choose_target_level(level_sizes: dict[int, int], n_uncompacted_rows: int) -> int:
    """Return the lowest level that can hold its own rows, lower levels and the uncompacted rows."""
    level, n_rows = 0, n_uncompacted_rows
    while (n_rows := n_rows + level_sizes.get(level, 0)) > FAN_OUT**level:
        level += 1
    return level


class KeyedTable:
    """A snapshot plus subsequent upserts. Version numbers must not decrease.

    An upsert writes only its own rows. Once `max_changes` upserts accumulate, the next one also
    compacts them to keep reads cheap. Rewriting the latest version replaces it. Compaction takes
    effect only on completion, so an upsert can be safely interrupted at any point.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 30
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.max_changes = max_changes
        self._snapshots = self._table("snapshots")
        self._changes = self._table("changes")

    def latest_version(self) -> int | None:
        """Return the latest version, or None before the first upsert."""
        return max(self._snapshots.ids() + self._changes.ids(), default=None)

    def layers(self, before: float = math.inf) -> TableState:
        """Return the table state `before` a version, using a few listings and no Spark job."""

        def list_layers(table: BatchTable, since: float) -> list[Layer]:
            sizes = table.sizes().items()
            return [
                Layer(table, version, n_rows)
                for version, n_rows in sizes
                if since < version < before
            ]

        if not (snapshots := list_layers(self._snapshots, -math.inf)):
            return TableState(None, {}, [])
        levels, since = {}, snapshots[-1].version
        for level, table in self._levels().items():
            for latest in list_layers(table, since)[-1:]:
                levels[level], since = latest, latest.version
        return TableState(snapshots[-1], levels, list_layers(self._changes, since))

    def read(
        self, schema: StructType | str | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current rows, or those `before` a version. An unwritten table needs `schema`."""
        state = self.layers(before)
        snapshot_versions = [state.snapshot.version] if state.snapshot else []
        df = self._snapshots.read(snapshot_versions, schema).drop("version")
        return (
            self._overlay(df, self._newest(state.changes, schema))
            if state.changes
            else df
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert new rows and replace those with matching keys. Keys in `df` must be unique."""
        previous_state = self.layers(before=version)
        if not previous_state.snapshot:
            self.replace(df, version)
            return
        self._changes.write(df, version)
        if len(previous_state.loose) < self.max_changes:
            return
        if (
            FAN_OUT * sum(layer.n_rows for layer in previous_state.changes)
            >= previous_state.snapshot.n_rows
        ):
            updates_df = self._changes.read([version], df.schema).drop("version")
            self.replace(self._overlay(self.read(before=version), updates_df), version)
        elif previous_state.loose:
            self._merge(previous_state)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df`.

        Keeps the previous state for retries and deletes older data written by this process.
        """
        self._snapshots.write(df, version)
        self._retire_before(self.layers(before=version))

    def _merge(self, state: TableState) -> None:
        """Merge the uncompacted changes, which are all immutable by now, into a level."""
        # Superseded layers are kept until the next compaction so that active readers can finish.
        self._retire_before(state)
        level_sizes = {level: layer.n_rows for level, layer in state.levels.items()}
        target_level = choose_target_level(
            level_sizes, sum(layer.n_rows for layer in state.loose)
        )
        layers_to_merge = [
            layer for level, layer in state.levels.items() if level <= target_level
        ]
        merged_df = self._newest([*layers_to_merge, *state.loose])
        self._table(f"levels/{target_level}").write(merged_df, state.loose[-1].version)

    def _retire_before(self, state: TableState) -> None:
        """Delete versions written by this process that neither `state` nor a later state needs."""
        if not state.snapshot:
            return
        active_layers = [state.snapshot, *state.changes]
        for table in (self._snapshots, self._changes, *self._levels().values()):
            active_versions = {
                layer.version for layer in active_layers if layer.table == table
            }
            table.discard(
                [
                    v
                    for v in table.ids()
                    if v <= active_layers[-1].version and v not in active_versions
                ]
            )

    def _newest(
        self, layers: list[Layer], schema: StructType | str | None = None
    ) -> DataFrame:
        """Return the latest row for each key across the given layers."""
        tables = dict.fromkeys(layer.table for layer in layers)
        versions = {
            table: [v for layer_table, v, _ in layers if layer_table == table]
            for table in tables
        }
        df = union_by_name(*(table.read(versions[table], schema) for table in tables))
        if len(layers) > 1:
            df = first_per_group(df, self.key, [F.desc("version")])
        return df.drop("version")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_on(
            base_df, updates_df.select(*self.key), self.key, "left_anti", null_safe=True
        )
        return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

    def _levels(self) -> dict[int, BatchTable]:
        """Return the table for every level ever written, highest level first."""
        levels = map(int, filesystem.child_names(self.spark, f"{self.path}/levels"))
        return {
            level: self._table(f"levels/{level}")
            for level in sorted(levels, reverse=True)
        }

    def _table(self, name: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/{name}", "version", is_disposable=True
        )
