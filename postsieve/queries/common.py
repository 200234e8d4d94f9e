"""Shared helpers for the built-in jobs."""

from datetime import datetime

from pyspark.sql import SparkSession

from postsieve.scratch import scratch_folder
from postsieve.sources.store import Store
from postsieve.sources.tables import Tables

# Fixed search timestamp for the built-in jobs. The underlying operators accept any timestamp.
AS_OF = datetime(2025, 4, 2, 18)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty scratch store with no ledger."""
    return Store(spark, scratch_folder(spark, "store"))


def create_seeded_store(tables: Tables) -> Store:
    """Create a scratch store whose ledger is seeded with the URLs seen before the first run."""
    store = create_empty_store(tables.spark)
    store.ledger.absorb(tables.seen)
    return store
