"""Tests for quality rules based on distribution divergence. Low-quality texts are deliberately corrupted."""

import math
import random
import re
import statistics
from collections import Counter

import pytest

from lowtide.llm.corpus import read_labels
from lowtide.llm.quality import QualityRules, evaluate_quality, build_language_profiles
from lowtide.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

LANGUAGES = ["ka", "eau"] * 15
CLEAN_TEXTS = [generate_text(seed, 300, lang) for seed, lang in enumerate(LANGUAGES)]


@pytest.fixture(scope="module")
def profiles(spark):
    return build_language_profiles(
        documents(
            spark, [*CLEAN_TEXTS, None, "", "tiny"], lang=[*LANGUAGES, "ka", None, "xx"]
        )
    )


def compute_expected_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def character_shares(text: str) -> list[float]:
    common_predicates = [lambda character: "a" <= character <= "z", " ".__eq__]
    predicates = [
        *common_predicates,
        str.isspace,
        str.isupper,
        str.isalpha,
        ".,".__contains__,
        str.isdigit,
        bool,
    ]
    class_counts = Counter(
        next(i for i, predicate in enumerate(predicates) if predicate(character))
        for character in text
    )
    return [class_counts[i] / len(text) for i in range(len(predicates))]


def compute_js_distance(p: list[float], q: list[float]) -> float:
    def entropy(probabilities: list[float]) -> float:
        return -sum(prob * math.log2(prob) for prob in probabilities if prob > 0)

    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


def test_counts_match_python_reference(spark, profiles):
    rng, alphabet = random.Random(1), [
        *"abcdeé😀#|<",
        "  ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 40_000),
        f"{generate_text(2, 20_000)}\n" * 2,
        f"{generate_text(3, 25)} " * 2,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(900))) for _ in range(150)]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    docs = with_conflicting_columns(
        documents(spark, texts, lang=[None] * len(texts)), "n_words", "kept"
    )
    quality_df = evaluate_quality(docs, profiles)
    assert_native_plan(quality_df)
    rows = collect_sorted_by_id(quality_df)
    assert [tuple(row[name] for name in metric_columns) for row in rows] == [
        compute_expected_counts(text) for text in texts
    ]
    assert all(row.kept is False for row in rows if row.base_failed) and {
        row.size for row in rows
    } == {"mine"}


def test_profiles_and_distances_match_python_reference(spark, profiles):
    assert sorted(profile.lang for profile in profiles) == ["eau", "ka"]
    profile = next(p for p in profiles if p.lang == "eau")
    word_counts = Counter(" ".join(CLEAN_TEXTS[1::2]).split())
    assert (
        profile.words
        == sorted(word_counts, key=lambda word: (-word_counts[word], word))[:16]
    )
    assert profile.shares[:-1] == pytest.approx(
        [word_counts[word] / word_counts.total() for word in profile.words]
    )
    medians = map(statistics.median, zip(*map(character_shares, CLEAN_TEXTS[1::2])))
    assert profile.characters == pytest.approx(list(medians), abs=0.01)

    text = f"{generate_text(77, 200, 'eau')}, Élan 42 (OK)."
    row = evaluate_quality(documents(spark, [text], lang=["eau"]), profiles).first()
    word_frequencies = [
        words(text).count(word) / len(words(text)) for word in profile.words
    ]
    assert row.character_distance == pytest.approx(
        compute_js_distance(character_shares(text), profile.characters)
    )
    assert row.word_distance == pytest.approx(
        compute_js_distance(
            [*word_frequencies, 1 - sum(word_frequencies)], profile.shares
        )
    )


def test_low_quality_texts_are_rejected_with_expected_reason(spark, profiles):
    text = generate_text(50, 300)
    cases = [
        (text, "ka", None),
        (f"{generate_text(51, 55)} +1 (202) 555-0143", "ka", None),
        (text, None, None),
        (generate_text(52, 300, "eau"), "unheard of", None),
        (text, "eau", "odd_words"),
        (" ".join(word for word in words(text) if len(word) > 2), "ka", "odd_words"),
        (text.upper(), "ka", "odd_characters"),
        (text.replace(" ", "### "), "ka", "odd_characters"),
        (f"{generate_text(53, 40)} " * 3, "ka", "repetitive"),
        (generate_text(54, 49), "ka", "too_short"),
    ]
    texts, languages, reasons = map(list, zip(*cases))
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, texts, lang=languages), profiles)
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in reasons
    ]


def test_distance_rules_are_skipped_below_minimum_length(spark, profiles):
    docs = documents(spark, [generate_text(1, 10).upper()], lang=["ka"])
    row = evaluate_quality(docs, profiles, QualityRules(min_words=5)).first()
    assert row.character_distance > 0.8 and row.kept


def test_only_base_rules_apply_without_profiles(spark):
    empty_df = documents(spark, [], lang=[])
    assert (
        build_language_profiles(empty_df) == []
        and evaluate_quality(empty_df, []).collect() == []
    )
    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(spark, [generate_text(1, 99).upper(), None], lang=["ka", None]),
            [],
        )
    )
    assert [(row.kept, row.word_distance) for row in rows] == [
        (True, None),
        (False, None),
    ]
    assert build_language_profiles(documents(spark, [" " * 3000], lang=[None]))[
        0
    ].shares == [1.0]


def test_predictions_match_sample_corpus_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        document_quality(spark, data_dir)
        .where("NOT base_failed")
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            statistics.mean(
                row.kept == quality for row in rows if row.quality == quality
            )
            > 0.95
        )
