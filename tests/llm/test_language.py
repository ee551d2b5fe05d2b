"""Tests for compression-based language identification."""

import zlib

import pytest

from lowtide.llm.corpus import read_documents
from lowtide.llm.language import identify_language, train_dictionaries
from lowtide.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_corpus,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

KNOWN_LANGUAGES = ["ka", "sch", "eau"] * 20


@pytest.fixture(scope="module")
def dictionaries(spark):
    texts = [
        generate_text(seed, 200, lang) for seed, lang in enumerate(KNOWN_LANGUAGES)
    ]
    return train_dictionaries(
        documents(
            spark,
            [*texts, None, "no label", "123"],
            lang=[*KNOWN_LANGUAGES, "xx", None, "yy"],
        )
    )


def test_trains_only_on_labelled_texts_with_letters(dictionaries):
    assert sorted(dictionaries) == ["eau", "ka", "sch"]


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(
    spark, dictionaries
):
    texts = [
        generate_text(1000 + seed, 30, lang)
        for seed, lang in enumerate(KNOWN_LANGUAGES)
    ]
    noisy_texts = [text.upper().replace(" ", "!! ") for text in texts]
    rows = collect_sorted_by_id(
        identify_language(documents(spark, texts + noisy_texts), dictionaries)
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang, False) for lang in KNOWN_LANGUAGES * 2
    ]


def test_rejects_low_margin_predictions(spark, dictionaries):
    unknown_row, known_row = collect_sorted_by_id(
        identify_language(
            documents(spark, [generate_text(1, 400, "zhy"), generate_text(99, 400)]),
            dictionaries,
        )
    )
    assert unknown_row.rejected and unknown_row.lang_pred in dictionaries
    assert unknown_row.score < 0.02 < known_row.score <= 1


def test_long_texts_are_not_truncated(spark, dictionaries):
    text = f"{generate_text(100, 3000, 'sch')} {generate_text(101, 60_000, 'eau')}"
    assert (
        identify_language(documents(spark, [text]), dictionaries).first().lang_pred
        == "eau"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, dictionaries):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, doc_id=[None, *range(1, 8)] * 2), "SCORE"
    )
    rows = collect_sorted_by_id(identify_language(docs, dictionaries))
    assert rows[::2] == rows[1::2]
    assert [row.lang_pred == "und" for row in rows[::2]] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert all(
        row.rejected and row.score == 0 for row in rows if row.lang_pred == "und"
    )
    assert all(
        0 <= row.score <= 1 and row["_record"] == row["odd.name"] == "mine"
        for row in rows
    )


def test_handles_ties_single_language_and_empty_inputs(spark, dictionaries):
    docs = documents(spark, [generate_text(500, 100)])
    dictionary = dictionaries["ka"]
    assert identify_language(docs, {"b": dictionary, "a": dictionary}).first()[-3:] == (
        "a",
        0.0,
        True,
    )
    assert not identify_language(docs, {"ka": dictionary}).first().rejected
    assert train_dictionaries(documents(spark, [], lang=[])) == {}
    assert identify_language(docs, {}).first()[-3:] == ("und", 0.0, True)
    assert identify_language(documents(spark, []), dictionaries).count() == 0


def test_training_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark,
):
    texts = [generate_text(seed, 300) for seed in range(30)]
    baseline = train_dictionaries(documents(spark, texts, lang=["ka"] * 30), 8, 50)
    duplicated_docs = documents(
        spark, texts + texts[:1] * 200, lang=["ka"] * 230
    ).repartition(7)
    assert (
        train_dictionaries(duplicated_docs, 8, 50) == baseline
        and len(baseline["ka"]) <= 8 * 51 + 1
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(
            documents(spark, texts[:3], lang=["a", "b", "c"]), max_languages=2
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(60)]
    labels = [
        "secret" if is_held_out else lang
        for is_held_out, lang in zip(held_out, KNOWN_LANGUAGES)
    ]
    docs = table(
        doc_id=list(range(60)),
        text=[
            generate_text(seed, 80, lang) for seed, lang in enumerate(KNOWN_LANGUAGES)
        ],
        lang=labels,
    )
    result = collect_sorted_by_id(
        document_languages(spark, write_corpus(tmp_path, documents=docs))
    )
    assert [(row.held_out, row.lang_pred) for row in result] == list(
        zip(held_out, KNOWN_LANGUAGES)
    )


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .where("held_out")
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97
