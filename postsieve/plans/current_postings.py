"""Maintain a table of the latest details of every posting by upserting batches on URL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.frames import create_small_df
from postsieve.operators.joins import join_on
from postsieve.operators.ranking import window_by
from postsieve.operators.unions import union_by_name
from postsieve.sources.batch_table import BatchTable
from postsieve.sources.keyed_table import KeyedTable


class CurrentPostings:
    """Table of the latest full row per URL, with `first_run_id`, `last_run_id` and `n_runs`."""

    def __init__(self, spark: SparkSession, root: str):
        self._postings = KeyedTable(spark, root, ["job_url"])
        self._merged = BatchTable(spark, f"{root}/merged_runs", "version")

    def merged_run_ids(self) -> set[int]:
        """Return the IDs of the runs already merged into the table."""
        if (version := self._postings.latest_version()) is None:
            return set()
        return {
            row.run_id for row in self._merged.read([version], "run_id long").collect()
        }

    def merge(self, batches: DataFrame, run_ids: Sequence[int]) -> None:
        """Upsert the cleaned batches of these runs, in any order, skipping runs already merged."""
        merged_ids = self.merged_run_ids()
        previous_version = self._postings.latest_version()
        pending_ids = set(run_ids) - merged_ids
        if not pending_ids and previous_version is not None:
            return
        run_id = F.col("run_id")
        updates = batches.filter(
            F.col("job_url").isNotNull() & run_id.isin(pending_ids)
        ).withColumns(
            {
                "first_run_id": run_id,
                "last_run_id": run_id,
                "n_runs": F.lit(1).cast("long"),
            }
        )
        if previous_version is not None:
            existing = join_on(
                self.read(), updates.select("job_url"), ["job_url"], "left_semi"
            )
            updates = union_by_name(updates, existing)

        # The merged run IDs take effect only once the matching postings version is written.
        version = (previous_version or 0) + 1
        merged_runs = create_small_df(
            updates.sparkSession, "run_id long", zip(merged_ids | pending_ids)
        )
        self._merged.write(merged_runs, version)
        self._postings.upsert(_merge_latest(updates.drop("run_id")), version)

    def read(self) -> DataFrame:
        """Return the current row for each URL."""
        return self._postings.read()


def _merge_latest(df: DataFrame) -> DataFrame:
    url_window = window_by(
        "job_url"
    )  # Each window partition has at most one row per run.
    with_run_stats = df.withColumns(
        {
            "first_run_id": F.min("first_run_id").over(url_window),
            "n_runs": F.sum("n_runs").over(url_window),
            "_last": F.max("last_run_id").over(url_window),
        }
    )
    return with_run_stats.filter(F.col("last_run_id") == F.col("_last")).drop("_last")
