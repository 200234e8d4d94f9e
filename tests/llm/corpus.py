"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wan ster ing tion ly".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's  they'll   we'RE 'tis''s \n x\n\ny \x0b\x0c z  ",
    "no break    wide　 \x1c \x85 next line\x00nul",
    "ΟΔΥΣΣΕΥΣ İstanbul é ́lone ǅ ß ﬁ ²³ ١٢٣ 12345678901234567890",
    "日本語のテキストです。中文文本，没有空格！한국어 🌱👩‍👩‍👧 \U000323b0x\U0010ffff",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|endoftext|><|endoftext|> </w> a</w>",
    "a" * 3001 + " " + "ab" * 700 + " " * 600 + "=" * 999,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "score",
    "kept",
    "spans",
    "count",
    "ids",
    "a",
    "label",
    "new_text",
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate random pseudo-words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from texts (IDs from 0) or (ID, text) pairs, plus conflicting columns."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs_df = table(spark, "doc_id long, text string", pairs).coalesce(2)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]))
    return [*rows, (50, prose(2)), (50, prose(2)), (50, prose(3)), (None, prose(4))]
