"""Stored Bloom filters and sketches that let later jobs avoid scanning the ledger and past runs."""

from pyspark.sql import DataFrame

from postsieve.operators import bloom, sketches
from postsieve.sources.store import Store, as_only_writer


@as_only_writer
def summarise_ledger(store: Store, ledger: DataFrame) -> None:
    """Store a Bloom filter and a distinct-count sketch of a ledger, superseding earlier ones."""
    store.ledger_filters.write_next(bloom.build_bloom_filter(ledger))
    store.ledger_sketches.write_next(sketches.ledger_sketch(ledger))


def screen_unseen(store: Store, df: DataFrame) -> DataFrame:
    """Return distinct URLs that the stored Bloom filter proves unseen. The ledger is not read."""
    return bloom.filter_definitely_unseen(df, store.ledger_filters.read_latest())


@as_only_writer
def summarise_runs(store: Store, results: DataFrame) -> None:
    """Store a sketch per run, overwriting only those runs. `results` must contain complete runs."""
    store.run_sketches.write_all(sketches.run_sketches(results))


def ledger_growth(store: Store) -> DataFrame:
    """Estimate per-run and cumulative distinct URL counts using only the stored sketches."""
    run_sketches = store.run_sketches.read(
        schema="run_id long, n_rows long, sketch binary"
    )
    return sketches.ledger_growth(run_sketches, store.ledger_sketches.read_latest())
