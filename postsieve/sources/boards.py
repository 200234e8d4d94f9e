"""Run the search grid against live job boards using a caller-supplied client.

A client is a function that runs one search. It is called on the executors with keyword arguments
`title`, `location`, `sites`, `limit` and `hours`, and returns a pandas DataFrame of postings, or
None if there are no results. The library ships no client and makes no network calls of its own.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsieve.columns import POSTING_SCHEMA, SEARCH_COLUMNS
from postsieve.operators.search import SearchSpec, search_grid, searched_sites
from postsieve.scratch import materialize

BoardClient = Callable[..., pd.DataFrame | None]


@dataclass(frozen=True)
class FetchResult:
    """The results of running a search grid.

    Attributes:
        results: the postings, tagged with their search and ordered by `search_idx`, `hit_rank`.
        errors: the failed searches, each with an error `message`.
        counts: every search with its result count, `n_found`.
    """

    results: DataFrame
    errors: DataFrame
    counts: DataFrame


def fetch_searches(
    client: BoardClient,
    spec: SearchSpec,
    hours: int,
    *,
    schema: str = POSTING_SCHEMA,
    parallelism: int | None = None,
) -> FetchResult:
    """Run every search, at most `parallelism` at a time. A failed search does not stop the others.

    Responses are materialized so that repeated actions do not query the boards again. `schema`
    defines the typed columns, which are null if missing from a response. Any other columns are
    kept as strings in the `extra_columns` map.
    """
    grid = search_grid(spec.titles, spec.locations, "title_pos", "location_pos")
    sites = searched_sites(spec.sites).agg(F.sort_array(F.collect_set("site"))).scalar()
    n_partitions = parallelism or grid.sparkSession.sparkContext.defaultParallelism
    requests = grid.withColumn("sites", sites).repartition(n_partitions, "search_idx")

    posting_type = f"struct<{schema}, extra_columns map<string, string>>"
    response_schema = StructType.fromDDL(
        f"{grid.schema.toDDL()}, message string, postings array<{posting_type}>"
    )
    fetch = _make_fetch_task(
        client, to_arrow_schema(response_schema), spec.results_per_search, hours
    )
    responses = materialize(requests.mapInArrow(fetch, response_schema), "answers")

    postings = responses.select(*grid.columns, F.posexplode("postings"))
    hit_rank = (F.col("pos") + 1).alias("hit_rank")
    n_found = F.zeroifnull(F.array_size("postings")).cast("long").alias("n_found")
    return FetchResult(
        postings.select("search_idx", hit_rank, "col.*", *SEARCH_COLUMNS),
        responses.where(F.col("message").isNotNull()).drop("postings"),
        responses.select("title_pos", "location_pos", *SEARCH_COLUMNS, n_found),
    )


def _make_fetch_task(
    client: BoardClient, response_schema: pa.Schema, limit: int, hours: int
) -> Callable:
    """Build the `mapInArrow` search function as a closure, so it is sent to executors by value."""
    *typed_fields, _extra_columns = response_schema.field("postings").type.value_type
    typed_schema = pa.schema(typed_fields)

    def fetch_postings(search: dict) -> list[dict]:
        response = client(
            title=search["search_title"],
            location=search["search_location"],
            sites=search["sites"],
            limit=limit,
            hours=hours,
        )
        if response is None:
            return []
        typed_df = response.reindex(columns=typed_schema.names).astype(object)
        table = pa.Table.from_pandas(
            typed_df.where(typed_df.notna(), None), preserve_index=False
        )
        extra_df = response.drop(columns=typed_schema.names, errors="ignore").astype(
            "string"
        )
        return [
            {**posting, "extra_columns": extra.dropna().to_dict()}
            for posting, (_, extra) in zip(
                table.cast(typed_schema).to_pylist(), extra_df.iterrows()
            )
        ]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search in batch.to_pylist():
                try:
                    search["postings"] = fetch_postings(search)
                except Exception as error:
                    search["message"] = f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pylist([search], response_schema)

    return fetch_partition
