"""Test that tiling matches a naive greedy search and finds every pair meeting the threshold."""

import random
from collections import Counter
from itertools import product

import pytest

from postsieve.llm import decontamination, queries
from postsieve.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from postsieve.llm.kernels.tiling import greedy_string_tiling
from tests.helpers import bag, table, values
from tests.llm.corpus import make_documents, edge_case_rows, prose

ITEMS_SCHEMA = "item_id long, text string"


def greedy_tiles(item: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(i: int, t: int) -> int:
        pairs = [*zip(item[i:], text[t:]), (None, None)]
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while item and text:
        starts = product(range(len(item)), range(len(text)))
        neg_length, i, t = min((-get_match_length(i, t), i, t) for i, t in starts)
        if -neg_length < min_match:
            break
        tiles.append((i, t, -neg_length))
        item[i : i - neg_length] = text[t : t - neg_length] = [None] * -neg_length
    return tiles


@pytest.mark.parametrize("seed", range(40))
def test_tiling_selects_longest_matches_first(seed):
    rng = random.Random(seed)
    item, text = (
        rng.choices([7, -7, 2**62][: 2 + seed % 2], k=rng.randrange(25)) for _ in "ab"
    )
    assert greedy_string_tiling(item, text, 1 + seed % 4) == greedy_tiles(
        item, text, 1 + seed % 4
    )


def test_seed_matching_finds_all_pairs_with_saturated_prefilter(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", 6)
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(6, 12)) for _ in range(8)]
    texts = [rng.choices("abcde", k=rng.randrange(40)) for _ in range(25)]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = greedy_tiles(item, text, 3)
        if sum(length for *_, length in tiles) / len(item) >= 0.6:
            expected[doc_id, item_id] = tiles
    benchmark_df = table(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    matches_df = find_contamination(
        make_documents(spark, list(map(" ".join, texts))), benchmark_df, 3, 0.6
    )
    actual = values(matches_df, "document.doc_id", "item_id", "tiles")
    assert len(expected) > 5
    assert {(doc_id, item_id): tiles for doc_id, item_id, tiles in actual} == expected


def test_detects_reordered_passages_among_edge_case_rows(spark):
    item = prose(30, 48)
    sentences = item.split(". ")
    contaminated = {
        60: (f"{prose(31)} “{item.upper()}” {prose(32)}", 1.0),
        61: (" (and so on) ".join(reversed(sentences)), 1.0),
        None: (" ".join(sentences[:3]), 0.5),
    }
    clean = [*edge_case_rows(), (63, " ".join(sentences[:2] * 5)), (64, "short too")]
    rows = [
        *clean,
        *((doc_id, text) for doc_id, (text, _) in contaminated.items()),
        (60, contaminated[60][0]),
    ]
    items = [
        (9, item),
        (8, item),
        (8, item),
        (None, prose(33)),
        (2, None),
        (3, "Too short."),
    ]
    docs_df = make_documents(spark, rows)
    benchmark_df = table(spark, ITEMS_SCHEMA, items)

    assert bag(mark_contaminated(docs_df, benchmark_df)) == Counter(
        [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean]
        + [
            (doc_id, True, 1, contaminated[doc_id][1], 8)
            for doc_id in (*contaminated, 60)
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and bag(
        clean_df, "doc_id", "text"
    ) == Counter(clean)


def test_empty_inputs_have_no_contamination(spark):
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, prose(1))])
    assert values(mark_contaminated(make_documents(spark, []), benchmark_df)) == []
    unmatched_df = mark_contaminated(
        make_documents(spark, [prose(1)]), benchmark_df.limit(0)
    )
    assert values(unmatched_df, "contaminated") == [False]


def test_detects_unspaced_cjk_items_even_if_reordered(spark):
    first = "一列火车每小时行驶六十公里"
    second = "请问三小时后它走了多远"
    japanese = "太郎は毎朝学校まで歩いて行きますか"
    items = [(1, f"{first}，{second}？"), (2, japanese)]
    benchmark_df = table(spark, "item_id long, text string", items)
    texts = [
        f"老师说{second}如果{first}呢",
        f"先生が{japanese}と聞いた",
        "火车很快，三小时就到了。",
    ]
    marked_df = mark_contaminated(make_documents(spark, texts), benchmark_df).orderBy(
        "doc_id"
    )
    assert values(marked_df, "item_id") == [1, 2, None]


def test_detects_short_items_and_items_in_unspaced_scripts(spark):
    thai_premise = "รถไฟวิ่งด้วยความเร็วหกสิบกิโลเมตร"
    thai_question = "หลังจากสามชั่วโมงจะไปได้ไกลเท่าไร"
    kana = "きのうはともだちとこうえんであそびましたか"
    items = [
        (1, "Capital of Burkina Faso?"),
        (2, "Xylography"),
        (3, thai_premise + thai_question),
        (4, kana),
    ]
    expected = {
        f"{prose(1)} Name the capital of Burkina-Faso! {prose(2)}": 1,
        "the capital of Burkina is not Faso": None,
        "On xylography.": 2,
        f"ครูถามว่า{thai_question}ถ้า{thai_premise}นะ": 3,
        "สามชั่วโมงนี้รถไฟมาหกสิบคันความเร็วไกลเท่าไรกิโลเมตรหลังจากวิ่งด้วย": None,
        f"せんせいが{kana}ときいた": 4,
    }
    marked_df = mark_contaminated(
        make_documents(spark, list(expected)), table(spark, ITEMS_SCHEMA, items)
    )
    assert values(marked_df.orderBy("doc_id"), "item_id") == list(expected.values())


def test_contamination_query_flags_all_sample_documents_containing_an_item(
    spark, sample_dir
):
    items = values(queries.read_table(spark, sample_dir, "benchmark"), "text")
    docs = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    contaminated_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    coverage = dict(
        values(queries.benchmark_contamination(spark, sample_dir), "doc_id", "coverage")
    )
    assert (
        contaminated_ids
        and len(coverage) == len(docs)
        and {coverage[doc_id] for doc_id in contaminated_ids} == {1}
    )
