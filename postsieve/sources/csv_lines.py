"""Split CSV files of any size into records, using multiple tasks per file.

Whether a line starts a record depends on whether the preceding lines leave a quote open. Each chunk
of lines is therefore parsed for both initial quote states: outside a quote (0) and inside one (1).
A window over one summary row per chunk then resolves its actual state and preceding record count.

The text is materialized once, by the tasks that read it. Only records that span chunk boundaries
are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postsieve.filesystem import literally
from postsieve.functions import csv_text
from postsieve.operators.joins import salted_join
from postsieve.operators.unions import union_by_name
from postsieve.scratch import materialize
from postsieve.session import configured
from postsieve.shipping import ship_package
from postsieve.sources.csv_folder import scanned_location

LINES_PER_STRETCH = 1000
RECORDS_PER_ROW = 500

_CHUNK_KEY = ["location", "offset", "stretch"]
_QUOTE_STATES = (0, 1)
_CHUNKING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # By default a Python worker receives 10,000 lines per batch and holds several copies in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}
_CHUNK_SCHEMA = (
    "location string, size long, offset long, stretch long, n_bytes long, lines array<string>, "
    "alone array<int>, n_begun array<int>, starts array<array<int>>"
)


def inspect_large_files(files: DataFrame) -> DataFrame | None:
    """Return `csv_records.inspect_files` output for files with a `location`, or None if none do."""
    if "location" not in files.columns:
        return None
    spark, large = files.sparkSession, files.filter(F.col("location").isNotNull()).drop(
        "content"
    )
    if not (
        locations := {location for (location,) in large.select("location").collect()}
    ):
        return None
    scan = spark.read.text(sorted(map(literally, locations)), lineSep="\n")
    with configured(spark, _CHUNKING_SETTINGS):
        chunks = materialize(_split_into_chunks(scan), "lines")
    chunk_states = materialize(_resolve_chunk_states(chunks), "stretches")
    rows = _assemble_records(chunks, chunk_states.filter(~F.col("is_cut_off")))

    truncation_flags = chunk_states.select("location", "is_cut_off").distinct()
    for metadata in (truncation_flags, _summarize_file_structure(rows)):
        large = large.join(metadata, "location", "left")
    status = (
        F.when(F.col("is_cut_off") | (F.col("width") > F.size("header")), "malformed")
        .when(F.isnull("header"), "empty")
        .when(F.array_contains("header", "job_url"), "ok")
        .otherwise("no_key")
    )
    large = materialize(large.withColumn("status", status), "files")

    is_valid = F.col("status") == "ok"
    rows = rows.filter(F.col("first_record") >= 0)
    valid_files = large.filter(is_valid)
    rows = salted_join(
        rows, valid_files, ["location"], "inner", spread_by=["first_record"]
    )
    no_records = F.when(is_valid, F.array()).cast("array<string>")
    invalid_or_empty = large.filter(~(is_valid & F.col("is_filled")))
    return union_by_name(
        rows,
        invalid_or_empty.withColumns({"first_record": F.lit(0), "records": no_records}),
    )


def _split_into_chunks(scan: DataFrame) -> DataFrame:
    """Group a text scan into chunks of `lines`, without line breaks or a byte-order mark.

    Chunks within a `location` are ordered by `offset`, then `stretch` (the chunk ID). For each
    initial quote state, `starts` holds the 1-based positions of lines that start outside a quote,
    `n_begun` the number of records started, and `alone` the final quote state.
    """
    text = F.make_valid_utf8("value")
    line = F.concat(text, F.lit("\n"))
    lines = scan.select(
        scanned_location().alias("location"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("stretch"),
        (F.octet_length("value") + 1).cast("long").alias("n_bytes"),
        text.alias("text"),
        csv_text.has_unclosed_quote(line).cast("int").alias("outside"),
        csv_text.has_unclosed_quote(F.concat(F.lit('"'), line))
        .cast("int")
        .alias("inside"),
        (~_is_blank(line)).cast("int").alias("filled"),
    )
    ship_package(scan.sparkSession)
    return lines.mapInArrow(
        partial(_chunk_batches, n_lines=LINES_PER_STRETCH), _CHUNK_SCHEMA
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_lines: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        changes = (
            pc.not_equal(col[1:], col[:-1])
            for col in (batch["location"], batch["offset"])
        )
        split_starts = (
            np.flatnonzero(pc.or_(*changes).to_numpy(zero_copy_only=False)) + 1
        )
        chunk_starts = np.union1d(split_starts, np.arange(0, len(batch), n_lines))
        bounds = [*chunk_starts.tolist(), len(batch)]
        flags = np.array(
            [batch[name].to_numpy() for name in ("outside", "inside", "filled")]
        )
        end_states, n_started, starts = zip(
            *(_trace_quote_states(*flags[:, a:b]) for a, b in pairwise(bounds))
        )
        int_list_type = pa.list_(pa.int32())
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(chunk_starts)
                    for name in batch.schema.names[:4]
                },
                "n_bytes": np.add.reduceat(batch["n_bytes"].to_numpy(), chunk_starts),
                "lines": pa.ListArray.from_arrays(bounds, batch["text"]),
                "alone": pa.array(end_states, int_list_type),
                "n_begun": pa.array(n_started, int_list_type),
                "starts": pa.array(starts, pa.list_(int_list_type)),
            }
        )


def _trace_quote_states(
    outside: np.ndarray, inside: np.ndarray, non_blank: np.ndarray
) -> tuple[list, list, list]:
    """Compute a chunk's `alone`, `n_begun` and `starts` using the `_quote_state_after` logic."""
    n_flips = np.cumsum(outside > inside)
    last_reset = np.maximum.accumulate(
        (outside == inside) * np.arange(1, len(non_blank) + 1)
    )
    end_states, n_started, starts = [], [], []
    for initial_state in _QUOTE_STATES:
        is_open = (
            np.append(initial_state, outside - n_flips)[last_reset] + n_flips
        ) % 2
        unquoted = np.flatnonzero(np.append(initial_state, is_open[:-1]) == 0)
        end_states.append(int(is_open[-1]))
        n_started.append(int(non_blank[unquoted].sum()))
        starts.append((unquoted + 1).tolist())
    return end_states, n_started, starts


def _resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state (`way`) and preceding record count (`n_earlier`).

    `is_cut_off` flags truncated files that end inside a quote.
    """
    window = Window.partitionBy("location").orderBy("offset", "stretch")
    whole_file = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A missing trailing newline is only detectable from the file size, allowing for a 3-byte BOM.
    missing_newline = (F.col("size") - F.sum("n_bytes").over(whole_file)).isin(-1, 2)
    return (
        chunks.drop("lines", "starts")
        .withColumn("open", _quote_state_after(window, 0))
        .withColumn("way", F.lag("open", 1, 0).over(window))
        .withColumn("n_own", F.col("n_begun")[F.col("way")])
        .withColumn("n_earlier", F.sum("n_own").over(window) - F.col("n_own"))
        .withColumn("is_cut_off", F.last("open").over(whole_file) == 1)
        .withColumn(
            "is_unbroken", missing_newline & F.lead("stretch").over(window).isNull()
        )
        .select(
            *_CHUNK_KEY,
            "way",
            "open",
            "n_own",
            "n_earlier",
            "is_cut_off",
            "is_unbroken",
        )
    )


def _assemble_records(chunks: DataFrame, chunk_states: DataFrame) -> DataFrame:
    """Build arrays of raw `records` indexed from `first_record`. The header (-1) gets its own row."""
    lines = chunks.select(*_CHUNK_KEY, "lines", "starts")
    resolved = salted_join(
        lines, chunk_states, _CHUNK_KEY, "inner", spread_by=["stretch"]
    )
    bounds = F.array_append(F.col("starts")[F.col("way")], F.size("lines") + 1)
    resolved = resolved.withColumns({"edges": bounds, "first": F.col("n_earlier") - 1})
    return union_by_name(
        _records_within_chunks(resolved), _records_across_chunks(resolved)
    )


def _records_within_chunks(chunks: DataFrame) -> DataFrame:
    starts = F.slice(
        "edges", 1, F.greatest(F.size("edges") - 1 - F.col("open"), F.lit(0))
    )
    texts = F.transform(
        starts, lambda start, i: _slice_lines(start, F.get("edges", i + 1))
    )
    records = F.transform(
        F.filter(texts, lambda text: ~_is_blank(text)), _strip_line_break
    )

    first = F.col("first")
    stop = F.col("first") + F.size("records")
    offsets = F.sequence(
        first - F.pmod(first, RECORDS_PER_ROW), stop - 1, F.lit(RECORDS_PER_ROW)
    )
    start = F.greatest(first, "mark")
    end = F.col("mark") + RECORDS_PER_ROW
    record_slice = F.slice(
        "records", (start - first + 1).cast("int"), (end - start).cast("int")
    )
    return (
        chunks.select("location", "first", records.alias("records"))
        .withColumn("mark", F.explode(F.when(stop > first, offsets)))
        .select("location", start.alias("first_record"), record_slice.alias("records"))
    )


def _records_across_chunks(chunks: DataFrame) -> DataFrame:
    """Reassemble records that span chunks from each chunk's leading and trailing fragments."""

    def make_fragment(index: Column, start: Column, stop: Column) -> Column:
        return F.struct(
            index.alias("first_record"), _slice_lines(start, stop).alias("text")
        )

    prev_index = F.col("first") - 1
    bound_at = partial(F.element_at, "edges")
    head = F.when(F.col("way") == 1, make_fragment(prev_index, F.lit(1), bound_at(1)))
    has_tail = (F.col("open") == 1) & (F.col("n_own") > 0)
    tail = F.when(
        has_tail, make_fragment(prev_index + F.col("n_own"), bound_at(-2), bound_at(-1))
    )
    fragments = chunks.select(
        *_CHUNK_KEY, F.inline(F.array_compact(F.array(head, tail)))
    )
    texts = F.sort_array(F.collect_list(F.struct("offset", "stretch", "text")))["text"]
    record = _strip_line_break(F.array_join(texts, ""))
    return fragments.groupBy("location", "first_record").agg(
        F.array(record).alias("records")
    )


def _summarize_file_structure(rows: DataFrame) -> DataFrame:
    """Return each file's `header`, max field count (`width`) and has-data flag (`is_filled`)."""
    is_header = F.col("first_record") < 0
    column_names = F.transform(
        csv_text.split_fields(F.col("records")[0]), csv_text.field_value
    )
    field_counts = F.transform(
        "records", lambda record: F.size(csv_text.split_fields(record))
    )
    stats = {
        "header": F.when(is_header, column_names),
        "width": F.array_max(field_counts),
        "is_filled": ~is_header,
    }
    return (
        rows.withColumns(stats)
        .groupBy("location")
        .agg(*(F.max(c).alias(c) for c in stats))
    )


def _slice_lines(start: Column, stop: Column) -> Column:
    """Rebuild the original text of a chunk's lines in the non-empty range [`start`, `stop`)."""
    lines = F.transform(F.sequence(start, stop - 1), lambda i: F.element_at("lines", i))
    line_ending = F.when(F.col("is_unbroken") & (stop > F.size("lines")), "").otherwise(
        "\n"
    )
    return F.concat(F.array_join(lines, "\n"), line_ending)


def _quote_state_after(window: WindowSpec, initial_state: int) -> Column:
    """Return the running quote state (1 if open) from each row's possible end states in `alone`.

    Each row preserves the state, flips it, or resets it to a value independent of earlier rows.
    """
    outside, inside = (F.col("alone")[state] for state in _QUOTE_STATES)
    n_flips = F.count_if(outside > inside).over(window)
    baseline = F.last(
        F.when(outside == inside, outside - n_flips), ignorenulls=True
    ).over(window)
    return F.pmod(F.coalesce(baseline, F.lit(initial_state)) + n_flips, 2).cast("int")


def _strip_line_break(text: Column) -> Column:
    return F.regexp_replace(text, r"\r?\n\z", "")


def _is_blank(text: Column) -> Column:
    return text.isin("", "\n", "\r\n")
