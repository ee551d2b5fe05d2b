"""Tests for source mixing with a low-discrepancy schedule."""

import math
from collections import Counter, defaultdict

import pytest

from lowtide.llm.mixing import golden_ratio_stride, materialize_mix, plan_mix
from lowtide.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

SOURCES = [
    *["hot"] * 60,
    *["Zeta", "alpha", "é", None] * 10,
    "tiny",
    *["blank"] * 3,
    *["odd"] * 5,
    "hot",
]
TEXTS = [
    *(generate_text(seed, 20 + seed).replace("a ", "a\n") for seed in range(101)),
    *EDGE_CASE_TEXTS,
    generate_text(0, 5000),
]
MIX_OPTIONS = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2, "block_words": 16}


def compute_expected_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2 * source_sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(rows: list) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_words[row.source] - row.target) <= 0.5
        )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, TEXTS, source=SOURCES), "target", "slot", "name"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, **MIX_OPTIONS)


def test_sources_meet_their_capped_targets(mix):
    rows = collect_sorted_by_id(mix.documents)
    assert [row.size for row in rows] == [len(words(text)) for text in TEXTS]
    assert_meets_targets(rows)
    assert_native_plan(mix.documents)


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(mix):
    block_sizes, source_by_slot = Counter(), {}
    for chunk in sorted(mix.schedule.collect(), key=lambda chunk: chunk[:2]):
        assert (
            chunk.position == block_sizes[chunk.slot]
            and source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        )
        block_sizes[chunk.slot] += chunk.end - chunk.start
    assert (
        list(block_sizes) == list(range(len(block_sizes)))
        and max(block_sizes.values()) == 16
    )
    assert (
        max(
            Counter(
                source_by_slot[slot] for slot, size in block_sizes.items() if size < 16
            ).values()
        )
        == 1
    )

    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[name]
                - (slot + 1) * total_counts[name] / len(source_by_slot)
            )
            < 4
            for name in total_counts
        )


def test_chunks_reconstruct_their_document_in_each_epoch(docs, mix):
    chunks = materialize_mix(docs, mix)
    assert_native_plan(chunks)
    reconstructed = defaultdict(str)
    sampled_words = Counter()
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.start):
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
        sampled_words[chunk.doc_id] += len(words(chunk.text))
    assert all(
        TEXTS[doc_id].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert sum(
        TEXTS[doc_id] != text for (doc_id, _), text in reconstructed.items()
    ) <= len(set(SOURCES))
    assert sampled_words == Counter(
        {row.doc_id: row.taken for row in mix.documents.collect()}
    )


def test_avoids_join_key_cast_that_would_reshuffle_text(docs, mix):
    assert (
        "cast(row_key"
        not in materialize_mix(docs, mix)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_schedule_depends_on_seed_but_not_partitioning(docs, mix, many_partitions):
    def collect_schedule(mix_plan):
        return sorted(mix_plan.schedule.collect(), key=lambda chunk: chunk[:2])

    assert collect_schedule(
        plan_mix(docs.repartition(7), **MIX_OPTIONS)
    ) == collect_schedule(mix)
    assert collect_schedule(plan_mix(docs, **MIX_OPTIONS, seed=1)) != collect_schedule(
        mix
    )


def test_handles_named_weights_duplicate_rows_and_share_above_epoch_cap(spark):
    docs = documents(
        spark,
        ["a b c"] * 5,
        doc_id=[None, 1, 1, 2, 3],
        source=["x", "x", "x", None, "unnamed"],
    )
    mix_plan = plan_mix(docs, {"x": 1, None: 5}, share=9, max_epochs=3)
    assert [
        (row.target, row.taken) for row in collect_sorted_by_id(mix_plan.documents)
    ] == [(27, 9)] * 3 + [(9, 9), (0, 0)]
    assert [chunk.text for chunk in materialize_mix(docs, mix_plan).collect()] == [
        "a b c"
    ] * 12


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_empty_schedule(spark, texts):
    mix_plan = plan_mix(
        documents(spark, texts, source=["x"] * len(texts)), **MIX_OPTIONS
    )
    assert mix_plan.schedule.collect() == []
    assert [(row.target, row.taken) for row in mix_plan.documents.collect()] == [
        (0, 0)
    ] * len(texts)


def test_golden_ratio_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_ratio_stride(num_slots), num_slots) == 1
        for num_slots in [*range(1, 600), 2**40, 200_560_490_130]
    )


def test_sample_corpus_meets_targets(spark, samples):
    assert_meets_targets(source_mix(spark, str(samples / "sf0.001")).collect())
