"""Tests for toxicity scoring, using made-up insults and target groups."""

import random
import zlib

import numpy as np
import pytest

from lowtide.llm.corpus import read_labels
from lowtide.llm.factorization import FactorizationMachine, SparseRows
from lowtide.llm.queries import toxicity_scores
from lowtide.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_corpus,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_xor_comments(seeds: range) -> tuple[list[str], list[int]]:
    """Generate comments labelled by their (insult, group) pair, so no single word predicts the label."""
    texts, labels = [], []
    for seed in seeds:
        insult, group = seed % 2, seed // 2 % 2
        tokens = [
            ("grox", "blarg")[insult],
            ("elves", "trolls")[group],
            *generate_text(seed, 12).split(),
        ]
        texts.append(" ".join(random.Random(seed).sample(tokens, len(tokens))))
        labels.append(int(insult == group))
    return texts, labels


def make_diverse_toxic_comments(seeds: range) -> tuple[list[str], list[int]]:
    """Generate labelled comments where every third contains one of 400 unrelated insults."""
    insults = [
        "".join(random.Random(i).choices("bcdfghjlpqsvwxyz", k=8)) for i in range(400)
    ]
    labels = [int(seed % 3 == 0) for seed in seeds]
    return [
        f"{generate_text(seed, 40)} {insults[seed % 400] * label}"
        for seed, label in zip(seeds, labels)
    ], labels


def make_sparse_xor_comments(seeds: range) -> tuple[list[str], list[int]]:
    """Generate XOR comments followed by non-toxic ones, giving each XOR term a document frequency of 3%."""
    xor_count = len(seeds) * 6 // 100
    texts, labels = make_xor_comments(seeds[:xor_count])
    texts += [generate_text(seed, 14) for seed in seeds[xor_count:]]
    texts = [
        f"{text} {generate_text(seed + 10**6, 40, 'sch')}"
        for seed, text in zip(seeds, texts)
    ]
    return texts, labels + [0] * (len(seeds) - xor_count)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 40)} {'Snarfling' * (seed % 5 == 0)}"
        for seed in range(300)
    ]
    labels = [int(seed % 5 == 0) for seed in range(300)]
    train_df = documents(
        spark, texts + EDGE_CASE_TEXTS, toxic=[*labels, 0, 0, None, 7, 0, 0, 0, 0]
    )
    return train_toxicity_model(train_df, max_rows_per_label=100)


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(5, 2))
    )
    features = rng.random(5)
    interactions = sum(
        features[i] * features[j] * fm.factors[i] @ fm.factors[j]
        for i in range(5)
        for j in range(i)
    )
    sparse = SparseRows(np.arange(5), features, np.array([0, 5]))
    assert fm.probabilities(sparse) == pytest.approx(
        1 / (1 + np.exp(-0.3 - features @ fm.weights - interactions))
    )


@pytest.mark.parametrize(("rank", "least", "most"), [(8, 0.97, 1.0), (0, 0.0, 0.75)])
def test_learning_xor_interactions_requires_latent_factors(spark, rank, least, most):
    texts, labels = make_xor_comments(range(1200))
    trained_model = train_toxicity_model(documents(spark, texts, toxic=labels), rank)
    texts, labels = make_xor_comments(range(5000, 5200))
    rows = score_toxicity(
        documents(spark, texts, toxic=labels), trained_model
    ).collect()
    assert least <= np.mean([row.predicted == row.toxic for row in rows]) <= most


def test_learns_large_toxic_vocabulary(spark):
    texts, labels = make_diverse_toxic_comments(range(9600))
    trained_model = train_toxicity_model(documents(spark, texts, toxic=labels))
    texts, labels = make_diverse_toxic_comments(range(12_000, 13_200))
    rows = score_toxicity(
        documents(spark, texts, toxic=labels), trained_model
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.97
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_learns_interactions_between_rare_words(spark):
    texts, labels = make_sparse_xor_comments(range(6000))
    trained_model = train_toxicity_model(documents(spark, texts, toxic=labels))
    texts, labels = make_sparse_xor_comments(range(10_000, 12_000))
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, texts, toxic=labels), trained_model)
    )
    is_correct = [row.predicted == row.toxic for row in rows]
    assert np.mean(is_correct[:120]) >= 0.95 and np.mean(is_correct[120:]) >= 0.99


def test_detects_word_variants_and_toxicity_at_end_of_long_text(spark, model):
    texts = [
        generate_text(900, 40),
        f"{generate_text(900, 40)} SNARFLINGS!",
        "qq " * 30_000,
        "qq " * 30_000 + "snarfling " * 40,
    ]
    assert [
        row.predicted
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ] == [0, 1, 0, 1]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, doc_id=[None, *range(1, 8)] * 2), "score"
    )
    rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert rows[::2] == rows[1::2] and rows[0].score == rows[2].score
    assert all(
        0 <= row.score < 0.7 and row.predicted == 0 and row.row == "mine"
        for row in rows
    )
    assert (
        score_toxicity(docs_df, model, threshold=rows[0].score)
        .where("text IS NULL")
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([0], 0), ([1], 1)])
def test_handles_empty_or_single_class_training_data(spark, labels, predicted):
    trained_model = train_toxicity_model(
        documents(spark, [""] * len(labels), toxic=labels)
    )
    assert (
        score_toxicity(documents(spark, ["anything"]), trained_model).first().predicted
        == predicted
    )
    assert score_toxicity(documents(spark, []), trained_model).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    ids = list(range(200))
    texts, labels = make_xor_comments(range(200))
    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, label in zip(ids, labels)
    ]
    corpus_dirs = [
        write_corpus(
            tmp_path / name,
            documents=table(doc_id=ids, text=texts),
            labels=table(doc_id=ids, toxic=toxic),
        )
        for name, toxic in (("true", labels), ("flipped", flipped_labels))
    ]
    baseline, flipped = (
        collect_sorted_by_id(toxicity_scores(spark, corpus_dir))
        for corpus_dir in corpus_dirs
    )
    assert baseline == flipped and [row.held_out for row in baseline] == [
        a != b for a, b in zip(labels, flipped_labels)
    ]


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_held_out_precision_and_recall_on_sample_corpus(spark, samples, scale, recall):
    data_dir = str(samples / scale)
    rows = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert (
        true_positives / sum(row.toxic for row in rows) > recall
        and true_positives / sum(row.predicted for row in rows) > 0.95
    )
