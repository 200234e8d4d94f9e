"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run repeats many small plans, and the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("postsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small partitions for data that fans out after a shuffle or compresses well.

    Spark coalesces shuffle partitions by compressed size. A default-sized task would sort a
    gigabyte of such rows, and each spill uses heap memory that Spark does not track.
    """
    return configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"})


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with overridden settings, for work that outlives a `with` block."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[None]:
    """Run an independent job in a background thread. On exit, wait for it and propagate errors."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
        yield
        future.result()
