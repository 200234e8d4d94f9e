"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postsieve import filesystem
from postsieve.frames import estimate_size_bytes

BYTES_PER_TASK = 8 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; where that is unset, one in the session's warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = filesystem.get_qualified_path(
        spark, spark.conf.get("spark.sql.warehouse.dir")
    )
    if warehouse.startswith("file:") and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse}/scratch"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its `scratch_scope` or application ends."""
    parent = shared_folder(spark)
    folder, cleanup = filesystem.make_temporary_folder(
        spark, parent, f"postsieve-{label}"
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, like: DataFrame | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage.

    Unlike `checkpoint()`, a written table gives downstream steps column pruning and accurate size
    statistics. `like` is an optional stored table with a comparable workload, whose size sets the
    number of write tasks. Without it, each small loop iteration may write one file per shuffle
    partition.
    """
    if like is not None:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.coalesce(
            min(max(cores, estimate_size_bytes(like) // BYTES_PER_TASK), 1 << 30)
        )
    return write_table(rows, f"{scratch_folder(rows.sparkSession, label)}/rows")


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics during the write, avoiding a second job."""
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in aggregates.items())
    return materialize(rows.observe(observation, *metrics), label), observation.get
