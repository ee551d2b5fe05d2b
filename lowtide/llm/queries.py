"""Queries that run each operator over a full corpus directory and report per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    min_by,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from lowtide.llm.corpus import read_benchmark, read_documents, read_labels
from lowtide.llm.decontamination import find_benchmark_items
from lowtide.llm.frames import WHITESPACE_PATTERN, broadcast_if_small
from lowtide.llm.identifiers import DISCOVERED_KIND, PII_FORMATS
from lowtide.llm.jaccard_join import cluster_near_duplicates
from lowtide.llm.language import identify_language, train_dictionaries
from lowtide.llm.mixing import plan_mix
from lowtide.llm.pii import find_personal_data
from lowtide.llm.quality import evaluate_quality, build_language_profiles
from lowtide.llm.substring_dedup import remove_repeated_passages
from lowtide.llm.token_counts import count_tokens_by_section
from lowtide.llm.toxicity import score_toxicity, train_toxicity_model
from lowtide.llm.vocabularies import Vocabulary

# Source weights cycle through 3, 1 and 2. The target size is 1.5x the corpus, with at most two epochs per source.
DEFAULT_MIX_CONFIG = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and flagging the other as ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    predictions = identify_language(
        docs, train_dictionaries(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the tokens allocated to each sentence. A document without text yields one row with a null sentence."""
    token_counts = count_tokens_by_section(
        read_documents(spark, data_dir), Vocabulary.read(tokenizer_file)
    )
    sentences = token_counts.select(
        "doc_id", "n_tokens", posexplode_outer("sections").alias("sentence", "part")
    )
    return sentences.select(
        "doc_id",
        "sentence",
        col("part.start").alias("char_start"),
        col("part.end").alias("char_end"),
        coalesce(col("part.n_tokens").cast("bigint"), lit(0)).alias("n_tokens"),
        coalesce("part.n_crossing", lit(0)).alias("n_crossing"),
        col("n_tokens").alias("doc_tokens"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), window_words=50
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts per kind and a hash of the spans that match a known format."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_FORMATS),
        sha2(
            format_spans(
                F.filter("pii_spans", lambda span: span.kind != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and distance from its language's histograms."""
    docs = read_documents(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(docs, build_language_profiles(docs))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reason",
        "character_distance",
        "word_distance",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``DEFAULT_MIX_CONFIG``."""
    return plan_mix(read_documents(spark, data_dir), **DEFAULT_MIX_CONFIG).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two of three folds and flagging the other as ``held_out``."""
    held_out = _assign_fold(3) == 1
    docs = read_documents(spark, data_dir)
    labels = broadcast_if_small(
        read_labels(spark, data_dir).where(~held_out).select("doc_id", "toxic"),
        "labels",
    )
    scored = score_toxicity(
        docs, train_toxicity_model(docs.where(~held_out).join(labels, "doc_id"))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and item with the highest containment."""
    docs = read_documents(spark, data_dir)
    best_match = min_by("item_id", struct(-col("containment"), "item_id")).alias(
        "item_id"
    )
    matches_per_doc = (
        find_benchmark_items(docs, read_benchmark(spark, data_dir))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            best_match,
        )
    )
    joined = docs.join(matches_per_doc, "doc_id", "left").fillna(
        0, ["n_items", "containment"]
    )
    return joined.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
