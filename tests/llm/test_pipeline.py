"""Tests for the pipeline stages from raw documents to the training mix. All PII is synthetic."""

import pytest

import corpus_pipeline
from lowtide.llm import frames
from lowtide.llm.corpus import read_documents
from lowtide.workspace import materialize
from tests.llm.corpora import (
    collect_sorted_by_id,
    write_corpus,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = generate_text(777, 30)
LANGUAGES = ["ka", "sch", "eau"] * 10
CLEAN_TEXTS = [generate_text(seed, 150, lang) for seed, lang in enumerate(LANGUAGES)]


def write_pipeline_corpus(tmp_path, texts: list, languages: list) -> str:
    docs = table(
        doc_id=list(range(len(texts))),
        text=texts,
        lang=languages,
        source=[("web", "books", None)[i % 3] for i in range(len(texts))],
        n_chars=[text and len(text) or None for text in texts],
    )
    return write_corpus(
        tmp_path, documents=docs, benchmark=table(item_id=[0], text=[BENCHMARK_ITEM])
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [frames.MAX_BROADCAST_BYTES, -1],
    ids=["small plans", "large plans"],
)
def test_each_stage_affects_only_expected_documents(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    dirty_texts = {
        30: None,
        31: "",
        32: generate_text(1, 400, "zhy"),
        33: CLEAN_TEXTS[0],
        34: f"{CLEAN_TEXTS[1]} ein",
        35: f"{generate_text(35, 5000)} {BENCHMARK_ITEM} {generate_text(36, 50)}",
        36: f"{generate_text(37, 80)} ann@example.org",
    }
    data_dir = write_pipeline_corpus(
        tmp_path,
        [*CLEAN_TEXTS, *dirty_texts.values()],
        LANGUAGES + [None] * len(dirty_texts),
    )
    docs = with_conflicting_columns(
        read_documents(spark, data_dir),
        "score",
        "rejected",
        "pii_spans",
        "component_id",
    )
    expected_columns = docs.columns
    expected_ids = set(range(37))
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [{30, 31, 32}, {33, 34}, {35}, set()], strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        expected_ids -= dropped_ids
        assert docs.columns == expected_columns and [
            row.doc_id for row in collect_sorted_by_id(docs)
        ] == sorted(expected_ids)

    *unchanged_rows, redacted_row = collect_sorted_by_id(docs)
    assert [(row.text, row.lang, row.score) for row in unchanged_rows] == [
        (*row, "mine") for row in zip(CLEAN_TEXTS, LANGUAGES)
    ]
    assert (redacted_row.text, redacted_row.lang) == (
        f"{generate_text(37, 80)} [EMAIL]",
        "ka",
    )
    assert redacted_row.n_chars == len(redacted_row.text)

    chunks = sorted(
        mix_stage(spark, docs, data_dir).collect(), key=lambda chunk: chunk[:2]
    )
    assert (
        abs(sum(len(words(chunk.text)) for chunk in chunks) - 1.5 * (30 * 150 + 81))
        <= 1.5
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, str(tmp_path / "mix")]
    )
    corpus_pipeline.main()
    assert (
        sorted(
            spark.read.parquet(str(tmp_path / "mix")).collect(),
            key=lambda chunk: chunk[:2],
        )
        == chunks
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_pipeline_corpus(tmp_path, [], [])).collect()
        == []
    )
