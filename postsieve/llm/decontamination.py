"""Detect documents that contain a benchmark item, even if its passages are reordered.

A *seed* is the hash of `min_match` consecutive words. Every tile consists of seeds shared by the
item and the document, so the scan emits only those seeds and no text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.blocks import Columns, split_batches, map_batches, map_column
from postsieve.llm.documents import document_key, sanitized_text, exclude_documents
from postsieve.llm.kernels.pieces import split_normalized_words, window_hashes
from postsieve.llm.kernels.ragged import Ragged
from postsieve.llm.kernels.tiling import Tile, greedy_string_tiling
from postsieve.operators.joins import salted_join
from postsieve.operators.ranking import first_per_group
from postsieve.scratch import materialize

# Cap the seed prefilter bitmap at 2 ** 28 bits (32 MB), regardless of benchmark size.
MAX_SCREEN_BITS = 28

# Scripts written without spaces, mapped to their approximate number of characters per word.
UNSPACED_SCRIPTS = {
    r"\p{Han}": 1,
    r"\p{Hiragana}\p{Katakana}": 2,
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}": 4,
}

_TILES_SCHEMA = "tiles array<struct<item_start: int, text_start: int, length: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return `document`, `item_id`, `coverage` and `tiles` for matches that reach `min_coverage`.

    Words are lowercased alphanumeric runs, or single characters of `UNSPACED_SCRIPTS`. Tiles are
    measured in words and span at least `min_match` words, or the equivalent number of characters in
    an unspaced script. A shorter item forms a single tile and must match in full, so exclude items
    such as "yes" from the benchmark. Items that are null or have no words never match. Items with
    identical words are deduplicated, keeping the smallest id, and duplicate rows of `docs` are
    reported once. Texts and items are never truncated.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match), "items")
    doc_seeds = materialize(_prefilter_document_seeds(docs, items), "hits")
    probe_seeds = materialize(_select_probe_seeds(items, min_coverage), "probes")
    seed_matches = doc_seeds.select("document", "seed").distinct()
    seed_matches = salted_join(
        seed_matches, probe_seeds, ["seed"], "inner", spread_by=["document"]
    )
    pairs = materialize(seed_matches.select("document", "item").distinct(), "pairs")
    pairs = salted_join(pairs, items, ["item"], "inner", spread_by=["document"])

    item_seeds = pairs.select(
        "document", "item", F.posexplode("seeds").alias("item_start", "seed")
    )
    item_seeds = item_seeds.groupBy("document", "seed", "item").agg(
        F.min("item_start").alias("item_start")
    )
    shared = (
        doc_seeds.join(item_seeds, ["document", "seed"])
        .groupBy("document", "item")
        .agg(
            F.flatten(F.collect_set(F.array("text_start", "item_start"))).alias(
                "shared"
            )
        )
    )
    candidates = pairs.join(shared, ["document", "item"])
    tiled = _compute_tile_coverage(
        candidates.select("document", "item_id", "words", "shared", "width")
    )
    return tiled.filter(F.col("coverage") >= min_coverage)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items`, and best `coverage` and `item_id`.

    Clean rows, including null and empty texts, have a null `item_id` and zero coverage. Coverage
    ties are broken by the smallest item id. Ids may be null or duplicated. Other columns are
    ignored. An empty benchmark marks every row as clean, and empty `docs` returns no rows.
    """
    best_item_id = F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"]
    match_stats = (
        find_contamination(docs, benchmark, min_match, min_coverage)
        .groupBy("document")
        .agg(
            F.count("*").alias("n"),
            F.max("coverage").alias("most"),
            best_item_id.alias("item_id"),
        )
    )
    marked = docs.select(document_key()).join(match_stats, "document", "left")
    return marked.select(
        "document.doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        F.coalesce("most", F.lit(0.0)).alias("coverage"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns regardless of their names.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty input
    returns no rows.
    """
    return exclude_documents(
        docs, find_contamination(docs, benchmark, min_match, min_coverage)
    )


def _hash_words(texts: pa.Array) -> Ragged:
    """Hash the normalized words of each text.

    Unspaced scripts are split into characters, since a whole clause would otherwise be one word.
    """
    spaced = pc.replace_substring_regex(
        texts, f"[{''.join(UNSPACED_SCRIPTS)}]", r" \0 "
    )
    return split_normalized_words(Ragged.from_arrow(spaced)).hashes()


def _compute_seed_widths(
    texts: pa.Array, n_words: np.ndarray, min_match: int
) -> np.ndarray:
    """Return each item's minimum tile length, scaled up for unspaced scripts.

    Five Thai characters, for example, are only about one word and would match by chance.
    """
    estimated_words = n_words.astype(float)
    for script, chars_per_word in UNSPACED_SCRIPTS.items():
        estimated_words -= pc.count_substring_regex(texts, f"[{script}]").to_numpy() * (
            1 - 1 / chars_per_word
        )
    scale = np.clip(
        np.rint(n_words / np.maximum(estimated_words, 1)),
        1,
        max(UNSPACED_SCRIPTS.values()),
    )
    return np.clip(n_words, 1, min_match * scale.astype(np.int64))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> Columns:
        words = _hash_words(texts)
        widths = _compute_seed_widths(texts, words.lengths, min_match)
        seeds_by_row = {}
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            seeds_by_row.update(
                zip(
                    rows,
                    _to_signed_hashes(window_hashes(words.take(rows), width)).rows(),
                )
            )
        seeds = [seeds_by_row[row] for row in range(len(words))]
        return {
            "words": _to_signed_hashes(words).to_lists(),
            "seeds": seeds,
            "width": widths,
        }

    texts = benchmark.select("item_id", sanitized_text())
    items = map_column(
        texts, "text", hash_batch, "words array<long>, seeds array<long>, width int"
    )
    items = items.filter(F.size("seeds") > 0).withColumn("item", F.xxhash64("words"))
    return first_per_group(items, ["item"], [F.asc_nulls_last("item_id")])


def _select_probe_seeds(items: DataFrame, min_coverage: float) -> DataFrame:
    """Return each item's seeds, minus the most frequent ones that together miss `min_coverage`.

    This prefix filter keeps common phrases from exploding the candidate join and loses no matches.
    """
    seeds = items.select(
        "item",
        "width",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("at", "seed"),
    )
    counts = seeds.groupBy("seed").count()
    with_counts = salted_join(
        seeds, counts, ["seed"], "inner", spread_by=["item"], counts=counts
    )

    item_window = Window.partitionBy("item")
    ranked = with_counts.withColumn(
        "rank", F.row_number().over(item_window.orderBy(F.desc("count"), "at"))
    )
    # Find the frequency rank at which cumulative word coverage first reaches `min_coverage`.
    cutoffs = (
        ranked.withColumn(
            "word", F.explode(F.sequence("at", F.col("at") + F.col("width") - 1))
        )
        .groupBy("item", "n_words", "word")
        .agg(F.min("rank").alias("rank"))
        .withColumn(
            "coverage",
            F.row_number().over(item_window.orderBy("rank")) / F.col("n_words"),
        )
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.min("rank").alias("enough_at"))
    )
    return (
        ranked.join(cutoffs, "item")
        .filter("rank >= enough_at")
        .select("item", "seed")
        .distinct()
    )


def _prefilter_document_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the document seeds that may occur in the benchmark, with their word offsets."""
    n_seeds, widths = items.agg(F.sum(F.size("seeds")), F.collect_set("width")).first()
    slot_bits = min(max(((n_seeds or 0) << 12).bit_length(), 6), MAX_SCREEN_BITS)
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(items, slot_bits)
    )

    def filter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            words = _hash_words(batch["text"])
            for seeds in (window_hashes(words, width) for width in widths):
                slots = seeds.values >> 64 - slot_bits
                hit_indices = np.flatnonzero(
                    seed_filter.value[slots >> 6] >> (slots & 63) & 1
                )
                rows = seeds.row_at(hit_indices)
                yield {
                    "document": batch["document"].take(rows),
                    "seed": _to_signed_hashes(seeds).values[hit_indices],
                    "text_start": hit_indices - seeds.offsets[rows],
                }

    texts = docs.select(document_key(), sanitized_text())
    schema = f"{texts.select('document').schema.toDDL()}, seed long, text_start int"
    return map_batches(texts, filter_seeds, schema)


def _build_seed_filter(items: DataFrame, slot_bits: int) -> np.ndarray:
    slot = F.shiftrightunsigned("seed", 64 - slot_bits)
    bitmap_words = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.bit_or(_bit_mask(slot % 64)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << slot_bits - 6, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _compute_tile_coverage(candidates: DataFrame) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "shared"):
            words = Ragged.from_arrow(batch["words"])
            shared = Ragged.from_arrow(batch["shared"])
            tiles = list(
                map(_tiles, words.rows(), shared.rows(), batch["width"].to_pylist())
            )
            n_covered = [sum(tile.length for tile in row) for row in tiles]
            yield {
                "document": batch["document"],
                "item_id": batch["item_id"],
                "coverage": n_covered / words.lengths,
                "tiles": [list(map(tuple, row)) for row in tiles],
            }

    key_schema = candidates.select("document", "item_id").schema.toDDL()
    return map_batches(
        candidates, tile_batches, f"{key_schema}, coverage double, {_TILES_SCHEMA}"
    )


def _tiles(words: np.ndarray, shared: np.ndarray, min_match: int) -> list[Tile]:
    """Reconstruct the document's matching spans from the shared seeds, then tile them."""
    item_words, doc_words = words.tolist(), {}
    for text_start, item_start in shared.reshape(-1, 2).tolist():
        doc_words.update(
            enumerate(item_words[item_start : item_start + min_match], text_start)
        )
        doc_words.setdefault(text_start + min_match, None)
    positions = sorted(doc_words)
    tiles = greedy_string_tiling(
        item_words, [doc_words[pos] for pos in positions], min_match
    )
    return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]


def _to_signed_hashes(hashes: Ragged) -> Ragged:
    return hashes.with_values(hashes.values.view(np.int64))


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
