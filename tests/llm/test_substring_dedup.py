"""Tests that the substring deduplication prefilter has no false negatives and only duplicates are removed."""

import random

import pytest
from pyspark.sql.functions import col, when

from lowtide.llm import tiles
from lowtide.llm.count_min import find_duplicate_candidates
from lowtide.llm.queries import repeated_passages
from lowtide.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_matches_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def deduplicate_brute_force(texts: list, width: int) -> list[tuple]:
    seen, result = set(), []
    for tokens in map(words, texts):
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        result.append(
            (
                len(tokens),
                len(removed_positions),
                [word for i, word in enumerate(tokens) if i not in removed_positions],
            )
        )
    return result


def make_overlapping_texts(seed: int, width: int) -> list:
    """Generate texts that combine new words with roughly window-sized passages from earlier texts."""
    rng = random.Random(seed)
    texts = [words(generate_text(seed, 5000)), ["ha"] * (2 * width)]
    for i in range(120):
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            length = rng.choice([width - 1, width, width + 1, 3 * width])
            text += source[start : start + length] + words(
                generate_text(1000 * i + len(text), rng.randint(0, 70))
            )
        texts.append(text or ["x"])
    joined_texts = [
        rng.choice([" ", "\n", "\t "]).join(text) for text in texts + texts[:9]
    ] + EDGE_CASE_TEXTS * 2
    return rng.sample(joined_texts, len(joined_texts))


@pytest.mark.parametrize(
    ("width", "depth", "counters"), [(50, 2, 16), (50, 1, 0.01), (7, 3, 2), (1, 2, 16)]
)
def test_every_sketch_size_matches_brute_force(spark, width, depth, counters):
    texts = make_overlapping_texts(width + depth, width)
    docs = with_conflicting_columns(documents(spark, texts), "suspects", "n_words")
    rows = collect_sorted_by_id(remove_repeated_passages(docs, width, depth, counters))
    assert [
        (row.n_words, row.n_removed, words(row.text)) for row in rows
    ] == deduplicate_brute_force(texts, width)
    assert all(row.text == text for row, text in zip(rows, texts) if not row.n_removed)


def test_removed_spans_with_mixed_whitespace_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b c\na b c"),
        (1, "a b c\na b c"),
        (2, " x\na b  c y\tz a b c"),
        (2, "q a b c"),
        (None, "a b c"),
    ]
    docs = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    actual = [
        (row.doc_id, row.text, row.removed)
        for row in remove_repeated_passages(docs, 3).collect()
    ]
    assert sorted(actual, key=str) == [
        (1, "a b c\na b c", []),
        (1, "a b c\na b c", []),
        (2, " x\ny\tz ", [(1, 4), (6, 9)]),
        (2, "q ", [(1, 4)]),
        (None, "a b c", []),
    ]


def test_sketch_finds_all_duplicates_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(tiles, "KEYS_PER_TILE", 5000)
    key = (
        when(col("id") < 10_000, -1)
        .when(col("id") < 12_000, col("id") % 1000)
        .otherwise(col("id"))
    )
    df = spark.range(0, 30_000, numPartitions=7).withColumn("key", key)
    candidate_ids = {
        row.id
        for row in find_duplicate_candidates(
            df, "key", 30_000, depth=2, counters_per_key=16
        ).collect()
    }
    assert candidate_ids >= set(range(12_000)) and len(candidate_ids) < 12_100


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_definition(
        repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )
