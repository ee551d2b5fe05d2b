"""Tests that the grouped prefix join matches a brute-force comparison of all pairs."""

import random
import sys
from itertools import combinations

import pytest

from lowtide.llm import frames, jaccard_join
from lowtide.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from lowtide.llm.queries import near_duplicates
from tests.comparison import assert_matches_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(
        sys.intern(" ".join(tokens[start : start + width])) for start in starts
    )


def find_similar_pairs_brute_force(
    texts: list, width: int, threshold: float
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        union_size = len(left - right) + len(right)
        intersection_size = len(left) + len(right) - union_size
        if 100 * intersection_size >= round(100 * threshold) * union_size:
            similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def cluster_brute_force(texts: list, width: int, threshold: float) -> list[tuple]:
    labels = list(range(len(texts)))
    for left_id, right_id in find_similar_pairs_brute_force(texts, width, threshold):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles(text, width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def make_near_duplicate_chains(seed: int) -> list:
    """Generate near-duplicates by inserting, deleting or replacing a few words in earlier texts."""
    rng = random.Random(seed)
    texts = [
        words(generate_text(seed + length, length))
        for length in (1, 2, 3, 8, 25, 60, 61, 120, 300)
    ]
    for _ in range(250):
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(variant))
            variant[start : start + rng.randint(0, 2)] = rng.choices(
                ["ka", "KA", "É", "é", "mu"], k=rng.randint(0, 2)
            )
        texts.append(variant)
    joined_texts = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS * 2
    return rng.sample(joined_texts, len(joined_texts))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_clusters_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_chains(width)
    clusters = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "component_id"),
        width,
        threshold,
    )
    assert collect_sorted_by_id(clusters) == cluster_brute_force(
        texts, width, threshold
    )


def test_large_input_plans_produce_same_clusters(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "LINKS_PER_TASK", 40)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 3)
    texts = make_near_duplicate_chains(7)
    assert collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), 3, 0.75)
    ) == cluster_brute_force(texts, 3, 0.75)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_chains(11)
    pairs, membership = find_similar_pairs(documents(spark, texts), 3, 0.7)
    shingle_sets = [shingles(text, 3) for text in texts]
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else None
        for shingle_set in shingle_sets
    ]
    expected = {
        pair: similarity
        for pair, similarity in find_similar_pairs_brute_force(texts, 3, 0.7).items()
        if set(pair) <= set(representative_ids)
    }
    assert sorted(pairs.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert collect_sorted_by_id(membership) == list(enumerate(representative_ids))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    letters = list("abcdefghijklmnopqrst")
    long_tokens = [f"w{i}" for i in range(60_000)]
    same_prefix_tokens = long_tokens[:40_000] + [
        word.replace("w", "v") for word in long_tokens[40_000:]
    ]
    texts = [
        letters,
        letters[:17],
        [*letters[3:], "z"],
        long_tokens,
        long_tokens[3000:],
        same_prefix_tokens,
    ]
    rows = collect_sorted_by_id(
        cluster_near_duplicates(
            documents(spark, [" ".join(text) for text in texts]), 1, 0.85
        )
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Return a list that records the number of candidate pairs verified in each round."""
    counts = []
    original_verify = jaccard_join._verified

    def counting_verify(pairs, *args, **kwargs):
        counts.append(pairs.count())
        return original_verify(pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_verified", counting_verify)
    return counts


def replace_words(text: str, seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words(text))), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words(text))
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, compared):
    texts = [replace_words(generate_text(1, 150), seed, 1) for seed in range(1500)]
    clusters = cluster_near_duplicates(documents(spark, texts + texts[:1] * 1500))
    assert clusters.groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(compared) < 20 * len(texts)


def test_similar_texts_mostly_below_threshold_need_few_comparisons(spark, compared):
    prefix = generate_text(1, 5)
    body = generate_text(2, 140)
    suffix = generate_text(3, 5)
    texts = [
        f"{prefix} {replace_words(body, seed, 1 + seed % 2)} {suffix}"
        for seed in range(1200)
    ]
    assert collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), 4, 0.85)
    ) == cluster_brute_force(texts, 4, 0.85)
    assert sum(compared) < 50 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (5, other_text),
        (None, "alone"),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (None, "alone"),
        (3, text),
        (5, other_text),
        (6, None),
        (7, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_sample_corpus_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_definition(
        near_duplicates(spark, data_dir), "near_duplicates", data_dir
    )
