"""Substring deduplication: remove passages seen in an earlier document, using a count-min sketch as a prefilter.

1. Count all windows in a count-min sketch. Each window is keyed by its *anchor* (minimizer), the minimum
   hash of the shorter word n-grams inside it. Equal windows have equal anchors, so the sketch can
   only overestimate. Adjacent windows usually share an anchor too, and are counted and looked up
   as a single run, which makes the sketch 16 times smaller.
2. Compute a 96-bit fingerprint only for the windows estimated to repeat (the *candidates*), and group by
   it to find the first document containing each. This is a plain aggregation, so even a passage that
   occurs in a third of all documents is partially aggregated before the shuffle.
3. Remove each document's candidate windows, except those that first occur in that document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct

from lowtide.llm.count_min import find_duplicate_candidates
from lowtide.llm.words import Hashes, Words, concat_ranges, iter_text_slices
from lowtide.workspace import materialize, materialize_with_metrics

_ANCHOR_CANDIDATES = 32
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    sketch_depth: int = 2,
    counters_per_anchor: float = 16,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words. Windows are compared without normalization, against the
    original input rather than the deduplicated output. Repeats within a single document are kept. The sketch
    size affects only performance, not the result.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words``,
    ``n_removed``, and the ``removed`` spans as zero-based, end-exclusive word indices. Null or short texts
    are returned unchanged. So are rows with a null id, which never cause removals from other rows.
    Rows with the same id are not deduplicated against each other. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    anchor_runs, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_iter_anchor_runs, window_words),
            "doc_id bigint, start int, length int, anchor bigint",
        ),
        "anchors",
        count=count("*"),
    )
    candidates = (
        find_duplicate_candidates(
            anchor_runs, "anchor", metrics["count"], sketch_depth, counters_per_anchor
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "length")).alias("suspects"))
    )
    # Both remaining passes read this join and Spark reuses the exchange, so the texts are shuffled only once.
    with_candidates = texts.join(materialize(candidates, "suspects"), "doc_id", "left")
    first_occurrences = (
        with_candidates.mapInArrow(
            partial(_iter_window_fingerprints, window_words),
            "doc_id bigint, hash bigint, check int",
        )
        .groupBy("hash", "check")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("firsts"))
    )
    return with_candidates.join(first_occurrences, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, window_words),
        "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>",
    )


def _iter_anchor_runs(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive windows that share an anchor."""
    ngrams_per_window = min(_ANCHOR_CANDIDATES, max(window_words * 2 // 3, 1))
    for batch in iter_text_slices(batch.drop_null() for batch in batches):
        anchors = (
            Words.between_spaces(batch["text"])
            .hashes()
            .shingles(window_words - ngrams_per_window + 1)
            .minima(ngrams_per_window)
        )
        starts = np.flatnonzero(anchors.differs_from_previous())
        rows = anchors.rows()[starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts - anchors.bounds[rows]).astype(np.int32),
                "length": np.diff(starts, append=len(anchors.values)).astype(np.int32),
                "anchor": anchors.values[starts].view(np.int64),
            }
        )


def _mark_candidate_windows(windows: Hashes, candidate_runs: pa.Array) -> np.ndarray:
    """Return a mask of the windows in ``candidate_runs``. Runs from a longer text with the same id are clipped."""
    rows = np.repeat(
        np.arange(len(candidate_runs)),
        candidate_runs.value_lengths().fill_null(0).to_numpy(),
    )
    starts, lengths = (field.to_numpy() for field in candidate_runs.flatten().flatten())
    mask = np.zeros(len(windows.values), bool)
    mask[
        concat_ranges(
            windows.bounds[rows] + starts,
            np.clip(windows.counts()[rows] - starts, 0, lengths),
        )
    ] = True
    return mask


def _iter_window_fingerprints(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batch.drop_null() for batch in batches):
        word_hashes = Words.between_spaces(batch["text"]).hashes()
        windows = word_hashes.shingles(window_words)
        check_hashes = word_hashes.shingles(window_words, seed=2)
        is_candidate = _mark_candidate_windows(windows, batch["suspects"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(windows.rows()[is_candidate]),
                "hash": windows.values[is_candidate].view(np.int64),
                "check": check_hashes.values[is_candidate].astype(np.int32),
            }
        )


def _remove_duplicate_spans(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.between_spaces(batch["text"])
        windows = words.hashes().shingles(window_words)
        is_candidate = _mark_candidate_windows(windows, batch["suspects"])
        texts, removed_spans = batch["text"].cast(pa.large_binary()).to_pylist(), [
            [] for _ in range(len(batch))
        ]
        for row in np.flatnonzero(batch["suspects"].is_valid()):
            candidate_starts = np.flatnonzero(
                is_candidate[windows.bounds[row] : windows.bounds[row + 1]]
            )
            first_seen_hashes = batch["firsts"].slice(row, 1).flatten().to_numpy()
            duplicate_starts = candidate_starts[
                ~np.isin(
                    windows[row][candidate_starts].view(np.int64), first_seen_hashes
                )
            ]
            if len(duplicate_starts):
                removed_spans[row] = _merge_window_spans(duplicate_starts, window_words)
                texts[row] = words.text_without(row, removed_spans[row])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in spans)
                        for spans in removed_spans
                    ],
                    pa.int64(),
                ),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
            }
        )


def _merge_window_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted in ascending order."""
    gaps = np.flatnonzero(np.diff(starts) > width)
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + width).tolist(),
        )
    )
