"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can distinguish an insult that
co-occurs with a group mention from the same two terms in benign contexts. A text's *terms* are its
lowercased words and their stems, which let the model generalize to other forms of a word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from lowtide.llm.factorization import FactorizationMachine, SparseRows
from lowtide.llm.frames import make_text_udf, with_struct_fields
from lowtide.llm.words import Words, mix, iter_text_slices
from lowtide.workspace import materialize_with_metrics

_HASH_BITS = 20
_NUM_BUCKETS = 1 << _HASH_BITS
_STEM_BYTE_LENGTHS = range(3, 9)
# Term counts are down-weighted in texts longer than this, where single occurrences often arise by chance.
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with a scale, a weight and a factor vector per hash bucket, regardless of corpus size."""

    scales: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    labelled: DataFrame,
    rank: int = 8,
    max_rows_per_label: int = 10_000,
    toxic_weight: float = 7 / 3,
    dropout: float = 0.25,
) -> ToxicityModel:
    """Train on rows of ``text`` and a 0/1 ``toxic`` label. Rows with a null or any other label are skipped.

    Spark computes term statistics over all rows. The model is fitted on every term of a deterministic sample
    of at most ``max_rows_per_label`` distinct texts per label, reweighted to represent the full dataset. Toxic
    rows get a class weight of ``toxic_weight``; with the default, a score of 0.7 means even odds. Each step
    masks a ``dropout`` fraction of the terms, so that an insult is learned even if it only co-occurs with others.
    If there are no training rows, the model scores everything 0.
    """
    toxic = col("toxic").cast("int")
    training_df, metrics = materialize_with_metrics(
        labelled.where(toxic.isin(0, 1)).select(col("text").cast("string"), toxic),
        "labelled",
        clean=count_if(toxic == 0),
        toxic=count_if(toxic == 1),
    )
    label_counts = np.array([metrics["clean"], metrics["toxic"]])
    scales = _compute_feature_scales(training_df, int(label_counts.sum()))
    samples = [
        _sample_texts(training_df.where(toxic == label), max_rows_per_label, total)
        for label, total in enumerate(label_counts)
    ]
    sample_sizes = np.array([len(sample) for sample in samples])
    label_weights = (
        label_counts
        / np.maximum(sample_sizes, 1)
        * sample_sizes.sum()
        / max(label_counts.sum(), 1)
        * (1, toxic_weight)
    )
    labels = np.repeat((0, 1), sample_sizes)
    text_slices = [
        batch["text"]
        for batch in iter_text_slices(pa.concat_tables(samples).to_batches())
    ]
    features = SparseRows.stacked(
        [
            _extract_features(texts, scales)
            for texts in text_slices or [pa.array([], pa.string())]
        ]
    )
    machine = FactorizationMachine.fit(
        features, _NUM_BUCKETS, labels, label_weights[labels], rank, dropout
    )
    return ToxicityModel(scales, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    A null or empty text is scored like a text with no known terms. All rows and columns are
    preserved, except that existing columns with the two output names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer() -> Callable[[pa.Array], list]:
        scales = broadcast_model.value.scales
        machine = broadcast_model.value.machine
        return lambda texts: [
            machine.probabilities(_extract_features(texts, scales)).round(12)
        ]

    scored = with_struct_fields(
        docs, make_text_udf(make_scorer, "score double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every term occurrence, and the word count of each text."""
    words = Words.normalized(texts)
    word_hashes = words.hashes()
    rows = [word_hashes.rows()]
    hashes = [word_hashes.values]
    for stem_length in _STEM_BYTE_LENGTHS:
        has_stem = words.ends - words.starts >= stem_length
        rows.append(rows[0][has_stem])
        hashes.append(mix(words.hashes(stem_length).values[has_stem]))
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)).view(np.int64),
        word_hashes.counts(),
    )


def _compute_term_weights(texts: pa.Array) -> SparseRows:
    """Return the length-normalized, log-scaled term frequencies of each text."""
    rows, terms, word_counts = _hash_terms(texts)
    row_term_keys, term_counts = np.unique(
        rows << _HASH_BITS | terms, return_counts=True
    )
    rows = row_term_keys >> _HASH_BITS
    terms = (row_term_keys & (_NUM_BUCKETS - 1)).astype(np.int32)
    weights = np.log1p(
        term_counts / np.sqrt(np.maximum(word_counts / _TYPICAL_WORD_COUNT, 1))[rows]
    )
    return SparseRows(terms, weights, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _extract_features(texts: pa.Array, scales: np.ndarray) -> SparseRows:
    term_weights = _compute_term_weights(texts)
    return SparseRows(
        term_weights.columns,
        (term_weights.values * scales[term_weights.columns]).astype(np.float16),
        term_weights.bounds,
    )


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency and sum of squared weights (in thousandths, for exact sums) per term."""
    doc_freqs, squared_sums = np.zeros((2, _NUM_BUCKETS), np.int64)
    for batch in iter_text_slices(batches):
        term_weights = _compute_term_weights(batch["text"])
        np.add.at(doc_freqs, term_weights.columns, 1)
        np.add.at(
            squared_sums,
            term_weights.columns,
            (1000 * term_weights.values**2).astype(np.int64),
        )
    seen_terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        [seen_terms, doc_freqs[seen_terms], squared_sums[seen_terms]],
        names=["term", "texts", "square"],
    )


def _compute_feature_scales(df: DataFrame, num_rows: int) -> np.ndarray:
    """Return the term weight multiplier for each hash bucket, or 0 for buckets that occur in no row."""
    partial_sums = df.mapInArrow(
        _aggregate_term_stats, "term bigint, texts bigint, square bigint"
    )
    doc_freq = F.sum("texts")
    squared_sum = F.sum("square") / 1000
    # IDF down-weights stop words. The floor protects terms that occur in many texts but only once in each.
    scale = greatest(
        log((num_rows + 1) / doc_freq) / 3,
        0.4 / greatest(squared_sum / doc_freq, lit(0.5)),
    )
    term_scales = partial_sums.groupBy("term").agg(scale.alias("scale")).toArrow()
    scales = np.zeros(_NUM_BUCKETS, np.float32)
    scales[term_scales["term"].to_numpy()] = term_scales["scale"].to_numpy()
    return scales


def _sample_texts(df: DataFrame, limit: int, num_rows: int) -> pa.Table:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct texts."""
    text_hash = xxhash64("text")
    sampled = (
        df.where(pmod(text_hash, lit(max(int(num_rows), 1))) < limit)
        .select("text")
        .distinct()
    )
    return (
        sampled.orderBy(text_hash)
        .limit(limit)
        .select(make_valid_utf8("text").alias("text"))
        .toArrow()
    )
