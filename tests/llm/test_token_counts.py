"""Tests for attributing token counts to spans using offset mappings."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lowtide.llm.corpus import read_documents
from lowtide.llm.queries import sentence_token_counts
from lowtide.llm.token_counts import (
    LINE_PATTERN,
    ALLOCATION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
    count_tokens_by_span,
)
from lowtide.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

FOLDER = Path(os.environ["TOKENIZER_DIR"])
SPANS_SCHEMA = "doc_id bigint, text string, spans array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def offsets():
    """Return a function giving token offsets for the default vocabulary, using a different library from the code under test."""
    tokenizer = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def count_brute_force(token_offsets: list, boundaries: list[int], rule: str) -> Counter:
    counts = Counter()
    for start, end in token_offsets:
        overlaps = Counter(
            sum(boundary <= position for boundary in boundaries)
            for position in range(start, end)
        )
        if rule == "proportional":
            counts.update(
                {
                    segment: num_chars / (end - start)
                    for segment, num_chars in overlaps.items()
                }
            )
        else:
            counts[
                (
                    min(overlaps)
                    if rule == "first_character"
                    else max(overlaps, key=overlaps.get)
                )
            ] += 1
    return counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_random_span_counts_match_brute_force(spark, offsets, rule):
    texts = [
        f"{generate_text(seed, 40, 'eau')} 😀漢 <|endoftext|>\n\n{generate_text(seed, 9)}"
        for seed in range(12)
    ]
    boundaries = [
        sorted(random.Random(seed).choices(range(len(text)), k=40))
        for seed, text in enumerate(texts)
    ]
    input_rows = [
        (i, text, list(zip(boundaries[i][::2], boundaries[i][1::2])))
        for i, text in enumerate(texts)
    ]
    for row in count_tokens_by_span(
        spark.createDataFrame(input_rows, SPANS_SCHEMA),
        Vocabulary.read(),
        "spans",
        rule,
    ).collect():
        expected = count_brute_force(offsets(row.text), boundaries[row.doc_id], rule)
        assert [section.n_tokens for section in row.sections] == pytest.approx(
            [expected[i] for i in range(1, 40, 2)]
        )
        assert row.n_tokens == len(offsets(row.text))
        assert row.n_unassigned + sum(
            section.n_tokens for section in row.sections
        ) == pytest.approx(row.n_tokens)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("largest_overlap", [3, 3]),
        ("first_character", [4, 2]),
        ("proportional", [3.2, 2.8]),
    ],
)
def test_token_crossing_sentence_boundary_follows_allocation_rule(
    spark, rule, expected
):
    row = count_tokens_by_section(
        documents(spark, ["Hello world. Good day."]), Vocabulary.read(), rule=rule
    ).first()
    assert [section.n_tokens for section in row.sections] == pytest.approx(expected)
    assert [
        (section.start, section.end, section.n_crossing) for section in row.sections
    ] == [(0, 13, 1), (13, 22, 1)]


def test_handles_ties_and_invalid_spans(spark):
    spans = [(2, 99), None, (-5, 2), (1, 2), (None, 3), (4, 1)]
    docs = spark.createDataFrame(
        [(0, "good", spans), (1, "good", None), (2, None, spans)], SPANS_SCHEMA
    )
    tied_row, null_spans_row, null_text_row = collect_sorted_by_id(
        count_tokens_by_span(docs, Vocabulary.read(), "spans")
    )
    assert [section.n_tokens for section in tied_row.sections] == [0, 0, 1, 0, 0, 0]
    assert (
        null_spans_row.sections,
        null_spans_row.n_unassigned,
        null_text_row.n_tokens,
    ) == ([], 1, 0)


def test_fields_are_tokenized_as_concatenated_text(spark):
    # Synthetic question and answer.
    rows = [(0, "Why not", "Because"), (1, None, "Because"), (2, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, question string, text string")
    result = collect_sorted_by_id(
        count_tokens_by_field(df, Vocabulary.read(), ["question", "text"])
    )
    assert [(row.n_tokens, row.n_unassigned, row.field_tokens) for row in result] == [
        (4, 1, {"question": 2, "text": 1}),
        (1, 0, {"question": 0, "text": 1}),
        (0, 0, {"question": 0, "text": 0}),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_section_counts_sum_to_total_for_each_tokenizer(spark, offsets, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(1, 20_000)}\n\n{generate_text(2, 30, 'eau')}"] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "sections")
    rows = collect_sorted_by_id(
        count_tokens_by_section(docs, Vocabulary.read(FOLDER / name), LINE_PATTERN)
    )
    encode = (
        SentencePieceProcessor(model_file=str(FOLDER / name)).encode
        if name.endswith(".model")
        else offsets
    )
    assert [row.n_tokens for row in rows] == [len(encode(text or "")) for text in texts]
    assert all(
        sum(section.n_tokens for section in row.sections) == row.n_tokens
        and row.start == "mine"
        for row in rows
    )


def test_handles_long_whitespace_empty_input_and_invalid_rule(spark):
    vocabulary = Vocabulary.read()
    assert (
        count_tokens_by_section(documents(spark, [" " * 1_100_000 + "a"]), vocabulary)
        .first()
        .n_tokens
        == 1_100_000
    )
    assert count_tokens_by_section(documents(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_section(documents(spark, []), vocabulary, rule="nearest")


def test_sentence_counts_sum_to_document_totals_on_sample_corpus(
    spark, samples, offsets
):
    data_dir = str(samples / "sf0.001")
    totals = (
        sentence_token_counts(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    expected = [
        (row.doc_id, *[len(offsets(row.text))] * 2)
        for row in collect_sorted_by_id(read_documents(spark, data_dir))
    ]
    assert collect_sorted_by_id(totals) == expected
