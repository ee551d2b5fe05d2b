"""Tests that the containment search matches a brute-force comparison of all benchmark items and documents."""

import random
import re

import pytest

from lowtide.llm.decontamination import drop_contaminated, find_benchmark_items
from lowtide.llm.queries import benchmark_contamination
from tests.comparison import assert_matches_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_corpus,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [
    generate_text(9000 + length, length)
    for length in (4, 5, 6, 9, 13, 14, 21, 22, 37, 60, 70, 140, 600)
]


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(r"(?:[a-z0-9]|[^\x00-\x7F])+", (text or "").lower())
    return set(zip(*(tokens[offset:] for offset in range(width))))


def benchmark(spark, texts: list, ids: list | None = None):
    return spark.createDataFrame(
        table(item_id=ids or list(range(len(texts))), text=texts)
    )


def make_contaminated_texts() -> list:
    """Generate texts of varying length that embed a verbatim, truncated, edited or reformatted benchmark item."""
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(300):
        item = words(rng.choice(BENCHMARK_ITEMS))
        reformatted = [f"{word.upper()}," for word in item]
        mid = len(item) // 2
        leaked_words = rng.choice(
            [
                item,
                item[: len(item) * 5 // 6],
                item[:mid],
                [*item[:mid], "x", *item[mid:]],
                reformatted,
            ]
        )
        filler_words = words(
            generate_text(seed, rng.choice([0, 30, 300, 3000]) if seed else 60_000)
        )
        insert_pos = rng.randint(0, len(filler_words))
        texts.append(
            " ".join(
                filler_words[:insert_pos] + leaked_words + filler_words[insert_pos:]
            )
        )
    return texts


@pytest.mark.parametrize("block_bytes", [16 << 20, 4000])
def test_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    texts = make_contaminated_texts()
    widths = [min(len(words(item)), 5) for item in BENCHMARK_ITEMS]
    benchmark_shingles = list(map(shingles, BENCHMARK_ITEMS, widths))
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(
            shingles(text, 4) | shingles(text, 5) for text in texts
        )
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    matches = find_benchmark_items(
        documents(spark, texts),
        benchmark(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    assert (
        sorted(matches.select("doc_id", "item_id", "n_shared", "n_shingles").collect())
        == expected
    )
    assert 100 < len(expected) < 250


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(1, 14)
    at_threshold = " ".join(words(item)[:12])
    below_threshold = " ".join(words(item)[:11])
    items = benchmark(spark, [item, item, None, "", "too short"], [None, None, 1, 2, 3])
    texts = [
        item,
        "clean",
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "too short",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, None, 1, 1, 2, 2, 3, 4]), "item_id"
    )
    matches = collect_sorted_by_id(find_benchmark_items(docs, items))
    expected = [(None, None, 1.0), (1, None, 0.8), (4, 3, 1.0)]
    assert [(row.doc_id, row.item_id, row.containment) for row in matches] == expected
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(clean_docs)] == [
        "clean",
        below_threshold,
        below_threshold,
        None,
    ]


def test_detects_short_items_and_scripts_without_spaces(spark, tmp_path):
    # The benchmark items and documents are synthetic.
    items = [
        "Zorblat",
        "who rules Qux?",
        "小猫每天早上都在花园里，追蝴蝶",
        "ねこはにわであそぶ",
        "แมวเล่นในสวน",
        "月亮",
        "?!",
    ]
    cases = {
        "a ZORBLAT, twice zorblat": 0,
        f"{generate_text(1, 500)} Who rules qux": 1,
        "他说小猫每天早上都在花园里追蝴蝶呢。": 2,
        "きょうもねこはにわであそぶよ": 3,
        "วันนี้แมวเล่นในสวนอีก": 4,
        "今晚的月亮很圆": 5,
        **dict.fromkeys(
            [
                "zorblats",
                "qux rules who",
                "who rules",
                "qux",
                "小猫每天早上睡觉",
                "亮月",
                "?!",
            ]
        ),
    }
    data_dir = write_corpus(
        tmp_path,
        documents=table(doc_id=list(range(len(cases))), text=list(cases)),
        benchmark=table(item_id=list(range(len(items))), text=items),
    )
    result = benchmark_contamination(spark, data_dir)
    assert [row.item_id for row in collect_sorted_by_id(result)] == list(cases.values())
    assert_matches_definition(result, "benchmark_contamination", data_dir)


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        find_benchmark_items(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_matches_sql_definition_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_definition(
        benchmark_contamination(spark, data_dir), "benchmark_contamination", data_dir
    )
