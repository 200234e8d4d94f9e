"""Detect and collapse periodic runs of repeated words, as produced by looping generators and scrapers.

Each document is processed within its input partition, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, map_column
from postsieve.llm.documents import row_struct, sanitized_text, replace_text
from postsieve.llm.kernels.periodicity import find_runs
from postsieve.llm.kernels.pieces import (
    is_ascii_space,
    build_ascii_mask,
    build_word_start_mask,
    split_words,
)
from postsieve.llm.kernels.ragged import Ragged, concat_ranges

MIN_RUN_WORDS = 12

_RUN_FIELDS = ["start", "length", "period"]
_RUNS_SCHEMA = """
    n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long,
    new_text string
"""


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, `n_dropped` and the collapsed `text` for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a sequence of
    at least `min_words` words that contains its smallest period at least twice and cannot be
    extended in either direction. `runs` lists the `start`, `length` and `period` of every run,
    including nested and overlapping ones, sorted by start and then period. A word is dropped, along
    with its leading whitespace, if it lies in any run beyond that run's first period. All other
    text is unchanged.

    There is no limit on text or period length. Null text is treated as empty and has no runs. Ids
    are passed through, so null and duplicate ids each produce an output row. Other columns are
    ignored. Empty input returns no rows.
    """
    runs_df = _with_runs(docs.select("doc_id", sanitized_text()), min_words)
    return runs_df.withColumnRenamed("new_text", "text")


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Collapse each run to one period, keeping all rows and columns. Rows without runs are unchanged."""
    return replace_text(
        _with_runs(docs.select(row_struct(), sanitized_text()), min_words)
    )


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, or null if none. Ties go to the earliest start, then smallest period."""
    max_length = F.array_max(F.transform(runs, lambda run: run["length"]))
    position = F.array_position(
        F.transform(runs, lambda run: run["length"]), max_length
    )
    return F.get(runs, (position - 1).cast("int"))


def _with_runs(df: DataFrame, min_words: int) -> DataFrame:
    if min_words < 2:
        raise ValueError("a run needs at least two words")

    def process_batch(batch: pa.Array) -> Columns:
        texts = Ragged.from_arrow(batch)
        space_mask = build_ascii_mask(texts.values, is_ascii_space)
        tokenized = split_words(texts, space_mask)
        words = tokenized.codes
        starts, lengths, periods = find_runs(words, min_words)

        coverage_deltas = np.bincount(starts + periods, minlength=len(words.values) + 1)
        coverage_deltas -= np.bincount(starts + lengths, minlength=len(coverage_deltas))
        is_dropped = np.cumsum(coverage_deltas[:-1]) > 0
        word_ends = np.flatnonzero(build_word_start_mask(texts, space_mask))
        word_ends += pc.binary_length(tokenized.distinct).to_numpy()[words.values]
        fields = [starts - words.offsets[words.row_at(starts)], lengths, periods]
        runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
        return {
            "n_words": words.lengths,
            "runs": pa.LargeListArray.from_arrays(
                np.searchsorted(starts, words.offsets), runs
            ),
            "n_dropped": words.count(is_dropped),
            "new_text": _remove_words(
                texts, word_ends, np.flatnonzero(is_dropped)
            ).to_binary(),
        }

    return map_column(df, "text", process_batch, _RUNS_SCHEMA)


def _remove_words(texts: Ragged, word_ends: np.ndarray, indices: np.ndarray) -> Ragged:
    """Remove the words at `indices` and their leading whitespace. None may be a text's first word."""
    byte_indices = concat_ranges(
        word_ends[indices - 1], word_ends[indices] - word_ends[indices - 1]
    )
    return Ragged(
        np.delete(texts.values, byte_indices),
        texts.offsets - np.searchsorted(byte_indices, texts.offsets),
    )
