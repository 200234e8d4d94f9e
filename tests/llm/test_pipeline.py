"""End-to-end test that each pipeline stage is applied and clean documents reach the output."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postsieve.llm.secret_scan import REDACTION_MARKER
from tests.helpers import table, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose

# Fake credential for testing.
TOKEN = hashlib.sha1(b"made up").hexdigest()
BENCHMARK_ITEM = prose(500, 40)

CLEAN_DOCS = {doc_id: prose(doc_id, 300) for doc_id in range(20)} | {
    None: prose(20, 20_000)
}
TEXT_WITH_SECRET = f'{prose(21)} token = "{TOKEN}" {prose(22)}'
REJECTED_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    (30, prose(23).replace(" ", " | ")),
    (31, CLEAN_DOCS[1]),
    (32, CLEAN_DOCS[2].lower().replace(". ", ".\n")),
    (3, CLEAN_DOCS[3]),
    (33, f"{prose(24)} {BENCHMARK_ITEM}"),
]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_retains_and_encodes_clean_documents(spark, tmp_path, empty):
    docs_df = make_documents(
        spark,
        [] if empty else [*REJECTED_DOCS, *CLEAN_DOCS.items(), (40, TEXT_WITH_SECRET)],
    )
    docs_df = docs_df.withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.lit(0)}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    expected = (
        {}
        if empty
        else CLEAN_DOCS | {40: TEXT_WITH_SECRET.replace(TOKEN, REDACTION_MARKER)}
    )
    actual = values(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
    )
    assert len(actual) == len(expected)
    assert dict(actual) == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
