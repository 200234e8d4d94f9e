"""Running array code over a column of a table, one block of bounded size at a time."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsieve.llm.kernels.ragged import partition_by_size
from postsieve.llm.worker_state import activate_operator
from postsieve.shipping import ship_package

# A task works on this much text at a time, and needs some tens of times as much memory for it.
BLOCK_BYTES = 2 << 20

Columns = Mapping[str, Any]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into blocks with about `size` bytes or list items in a column."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in partition_by_size(measure(values).to_numpy() + 1, size):
            yield batch.slice(start, stop - start)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    operator: str | None = None,
) -> DataFrame:
    """`mapInArrow` for a function that yields columns by name, as any arrays or lists.

    Tasks of one `operator`, by default the module of `work`, share what their worker keeps.
    """
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields, operator = to_arrow_schema(struct), operator or work.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        activate_operator(operator)
        for columns in work(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type) for field in fields
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)
            # Arrow's allocator would otherwise hold on to the freed buffers of many blocks.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def map_column(
    rows: DataFrame,
    column: str,
    work: Callable[[pa.Array], Columns],
    added: str | StructType,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace a column without nulls by the `added` columns that `work` makes of each block."""
    kept = [field for field in rows.schema if field.name != column]
    added = StructType.fromDDL(added) if isinstance(added, str) else added

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_batches(batches, column, block_size):
            yield {
                **{field.name: block[field.name] for field in kept},
                **work(block[column]),
            }

    return map_batches(rows, run, StructType([*kept, *added]), work.__module__)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
