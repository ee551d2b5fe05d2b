"""PII detection by bootstrapped contextual extraction, based on Snowball (Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and international phone numbers are detected by format and
serve as *seeds*. The words around a token form its *patterns*, such as ``reach me at ___``. Patterns and
strings form a bipartite graph that Spark scores iteratively: a pattern's confidence is derived from the
distinct strings that fill it, and a high-confidence pattern propagates confidence to its other fillers,
such as handles, local numbers and codes with no fixed format. These in turn support more patterns.

The full token graph is many times larger than the corpus, so it is never materialized. Each iteration
scans the texts for only the relevant subgraph, which gives the same result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lowtide.llm.contexts import Tokens
from lowtide.llm.frames import (
    ROW_KEY_TYPE,
    with_lookup_columns,
    join_to_documents,
    row_key,
    make_text_udf,
    with_struct_fields,
)
from lowtide.llm.identifiers import DISCOVERED_KIND, PII_KINDS, replace_spans
from lowtide.llm.words import iter_text_slices
from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize, materialize_with_metrics, create_empty_df

# Fraction of its best pattern's confidence that a string inherits. Decay limits semantic drift over long chains.
_CONFIDENCE_DECAY = 0.9
# Pseudocount of negative fillers per pattern, so that a few coincidental seeds do not yield high confidence.
_CONFIDENCE_SMOOTHING = 1
# Lookup hashes are broadcast in blocks of about this size. Each block requires one scan of the texts.
_KEYS_PER_BLOCK = 1 << 20
_OCCURRENCE_SCHEMA = f"row_key {ROW_KEY_TYPE}, kind string, start int, end int, instance bigint, is_code boolean, patterns array<bigint>"

_Batches = Iterator[pa.RecordBatch]


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.7,
    iterations: int = 3,
    known: DataFrame | None = None,
) -> DataFrame:
    """Add ``pii_spans``: (``kind``, ``start``, ``end``) in code points, sorted by ``PII_KINDS`` order, then start.

    Seeds are always reported. A token of any format that fills a pattern reaching ``min_confidence`` within
    ``iterations`` iterations is reported at every occurrence, with the kind ``identifier``. An ordinary word or
    number that mostly appears in other contexts, such as "home" in "reach me at home", is reported only where
    it fills such a pattern. Duplicate texts add no evidence. ``known`` can supply additional seeds of one or more
    tokens, such as customer numbers or names, in an ``identifier`` column; matching is case-insensitive.
    A null or empty text has no spans. All rows and other columns are preserved, including duplicates and null IDs.
    """
    texts = docs.select(
        row_key().alias("row_key"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    mentions = materialize(
        texts.mapInArrow(_iter_mention_occurrences, _OCCURRENCE_SCHEMA), "mentions"
    )
    mentions = mentions.withColumn(
        "confidence", (col("kind") != DISCOVERED_KIND).cast("double")
    )
    if known is not None:
        mentions = mentions.unionByName(
            _find_known_occurrences(texts, known).withColumn("confidence", lit(1.0))
        )
    discovered = mentions.limit(0)
    metrics = {"total": None}
    for _ in range(iterations):
        previous_metrics = metrics
        discovered, metrics = materialize_with_metrics(
            _expand_occurrences(
                texts, mentions.unionByName(discovered), min_confidence
            ),
            "instances",
            total=_sum_confidence(),
        )
        # Confidence never decreases, so an unchanged total means the iteration has converged.
        if metrics == previous_metrics:
            break

    accepted = mentions.where("confidence = 1").unionByName(discovered)
    ranked_span = struct(
        array_position(lit(list(PII_KINDS)), col("kind")).alias("rank"),
        "kind",
        "start",
        "end",
    )
    sorted_spans = transform(
        sort_array(collect_set(ranked_span)), lambda span: span.dropFields("rank")
    )
    spans = accepted.groupBy("row_key").agg(sorted_spans.alias("pii_spans"))
    return join_to_documents(
        docs, spans, _with_pii_spans, "personal-data", 64 + 64 * size("pii_spans")
    )


def _with_pii_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return with_lookup_columns(docs, (row_key(), spans)).withColumn(
        "pii_spans", coalesce("pii_spans", array())
    )


def _sum_confidence() -> Column:
    # Decimal sums are order-independent, which keeps results deterministic for patterns at the threshold.
    return F.sum(col("confidence").cast("decimal(10,9)"))


def _find_known_occurrences(texts: DataFrame, known: DataFrame) -> DataFrame:
    identifiers = known.select(
        make_valid_utf8(col("identifier").cast("string")).alias("text")
    )
    hashed = identifiers.mapInArrow(
        _texts_to_instances, "instance bigint, width bigint"
    ).distinct()
    known_instances, metrics = materialize_with_metrics(
        hashed, "known", widths=collect_set("width")
    )
    search_fn = partial(_iter_instance_occurrences, widths={1, *metrics["widths"]})
    return _search_in_blocks(
        texts,
        known_instances.select("instance").distinct(),
        search_fn,
        _OCCURRENCE_SCHEMA,
    ).where(col("kind") == DISCOVERED_KIND)


def _expand_occurrences(
    texts: DataFrame, occurrences: DataFrame, min_confidence: float
) -> DataFrame:
    """Run one iteration, returning the non-seed occurrences supported by the patterns around ``occurrences``.

    The input contains all of a pattern's support but only some of its fillers, so it gives an upper bound on
    confidence. Patterns whose bound is below the threshold are pruned before searching for fillers.
    """
    confidence = col("support") / (col("fillers") + _CONFIDENCE_SMOOTHING)
    candidate_patterns = (
        occurrences.select(
            explode("patterns").alias("pattern"), "instance", "confidence"
        )
        .groupBy("pattern", "instance")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("pattern")
        .agg(
            _sum_confidence().cast("double").alias("support"),
            count("*").alias("fillers"),
        )
        .where(confidence >= min_confidence)
    )
    search_fn = partial(_iter_pattern_fillers, min_confidence=min_confidence)
    edges = _search_in_blocks(
        texts,
        candidate_patterns.drop("fillers"),
        search_fn,
        "pattern bigint, support double, instance bigint",
    )
    patterns = materialize(
        edges.groupBy("pattern", "support")
        .agg(
            count_distinct("instance").alias("fillers"),
            bool_or(isnull("instance")).alias("is_refuted"),
        )
        .where(~col("is_refuted") & (confidence >= min_confidence))
        .select("pattern", confidence.alias("confidence")),
        "patterns",
    )
    seeds = occurrences.where("confidence = 1").select("instance").distinct()
    supported_instances = (
        join_aggregate(edges, patterns, ["pattern"])
        .select("instance")
        .distinct()
        .join(seeds, "instance", "left_anti")
    )
    return _score_occurrences(
        _search_in_blocks(
            texts,
            supported_instances,
            partial(_iter_instance_occurrences, widths={1}),
            _OCCURRENCE_SCHEMA,
        ),
        patterns,
    )


def _score_occurrences(occurrences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the occurrences to report with their token's ``confidence``, 0 for words mostly used in other contexts."""
    occurrences = occurrences.withColumn("context", xxhash64("patterns"))
    edges = occurrences.select(
        "instance", "is_code", "context", explode_outer("patterns").alias("pattern")
    ).distinct()
    contexts = (
        join_aggregate(edges, patterns, ["pattern"], "left")
        .groupBy("instance", "context")
        .agg(bool_or("is_code").alias("is_code"), F.max("confidence").alias("best"))
    )
    is_trusted = bool_or("is_code") | (2 * count("best") >= count("*"))
    instance_confidence = when(is_trusted, _CONFIDENCE_DECAY * F.max("best")).otherwise(
        0.0
    )
    scored = join_aggregate(
        occurrences,
        contexts.groupBy("instance").agg(instance_confidence.alias("confidence")),
        ["instance"],
    )
    scored = join_aggregate(
        scored,
        contexts.drop("is_code").dropna(subset="best"),
        ["instance", "context"],
        "left",
    )
    return scored.where("confidence > 0 OR best IS NOT NULL").drop("context", "best")


def _search_in_blocks(
    texts: DataFrame, lookup: DataFrame, search_fn: Callable[..., _Batches], schema: str
) -> DataFrame:
    """Union ``search_fn(batches, block)`` over broadcast blocks of ``lookup``, whose first column has unique hashes."""
    spark = texts.sparkSession
    lookup, metrics = materialize_with_metrics(lookup, "wanted", keys=count("*"))
    num_blocks = math.ceil(metrics["keys"] / _KEYS_PER_BLOCK)
    results = [create_empty_df(spark, StructType.fromDDL(schema))]
    for block_index in range(num_blocks):
        broadcast_block = spark.sparkContext.broadcast(
            lookup.where(pmod(lookup[0], lit(num_blocks)) == block_index).toArrow()
        )
        matches = texts.mapInArrow(
            lambda batches, block=broadcast_block: search_fn(batches, block.value),
            schema,
        )
        results.append(materialize(matches, "found"))
        broadcast_block.unpersist()
    return reduce(DataFrame.union, results)


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(tokens.rows[first_indices]),
            **tokens.describe(first_indices, last_indices),
        }
    )


def _iter_mention_occurrences(batches: _Batches) -> _Batches:
    for batch in iter_text_slices(batches):
        tokens = Tokens(batch["text"])
        if len(mention_indices := np.flatnonzero(tokens.is_mention)):
            yield _build_occurrence_batch(
                batch, tokens, mention_indices, mention_indices
            )


def _iter_instance_occurrences(
    batches: _Batches, block: pa.Table, widths: set[int]
) -> _Batches:
    """Yield occurrences of token n-grams, for each n in ``widths``, that match an ``instance`` in the block."""
    instance_index = pd.Index(block["instance"].to_numpy())
    for batch in iter_text_slices(batches):
        tokens = Tokens(batch["text"])
        for width in widths:
            starts = np.flatnonzero(
                np.arange(len(tokens.rows)) + width <= tokens.bounds[tokens.rows + 1]
            )
            if len(
                match_starts := starts[
                    instance_index.get_indexer(
                        tokens.instances(starts, starts + width - 1)
                    )
                    >= 0
                ]
            ):
                yield _build_occurrence_batch(
                    batch, tokens, match_starts, match_starts + width - 1
                )


def _texts_to_instances(batches: _Batches) -> _Batches:
    """Yield the ``instance`` hash and the ``width`` in tokens of each non-blank text."""
    for batch in iter_text_slices(batches):
        tokens = Tokens(batch["text"])
        bounds = np.unique(tokens.bounds)
        yield pa.record_batch(
            {
                "instance": tokens.instances(bounds[:-1], bounds[1:] - 1),
                "width": np.diff(bounds),
            }
        )


def _iter_pattern_fillers(
    batches: _Batches, block: pa.Table, min_confidence: float
) -> _Batches:
    """Yield the partition's distinct fillers per pattern, or one null if they alone put it below ``min_confidence``."""
    pattern_index = pd.Index(block["pattern"].to_numpy())
    supports = block["support"].to_numpy()
    # The last element is a sentinel for patterns not in the block, which get_indexer maps to -1.
    is_candidate = np.append(np.ones(len(block), bool), False)
    fillers_by_pattern = defaultdict(set)
    for batch in iter_text_slices(batches):
        tokens = Tokens(batch["text"])
        token_indices = np.arange(len(tokens.rows))
        patterns = tokens.patterns(token_indices, token_indices)
        positions = pattern_index.get_indexer(patterns.values)
        hits = np.flatnonzero(is_candidate[positions])
        filler_indices = patterns.rows()[hits]
        for position, instance in zip(
            positions[hits].tolist(),
            tokens.instances(filler_indices, filler_indices).tolist(),
        ):
            if is_candidate[position]:
                fillers_by_pattern[position].add(instance)
                if (
                    supports[position]
                    / (len(fillers_by_pattern[position]) + _CONFIDENCE_SMOOTHING)
                    < min_confidence
                ):
                    is_candidate[position], fillers_by_pattern[position] = False, {None}
    positions = np.repeat(
        np.fromiter(fillers_by_pattern, np.int64),
        np.fromiter(map(len, fillers_by_pattern.values()), np.int64),
    )
    instances = pa.array(
        [instance for fillers in fillers_by_pattern.values() for instance in fillers],
        pa.int64(),
    )
    yield from block.take(positions).append_column("instance", instances).to_batches()


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    ``options`` are forwarded to ``find_personal_data``. Overlapping spans are fully redacted. All rows and
    columns are preserved, and a null text stays null.
    """
    annotated = find_personal_data(
        docs.select("doc_id", "text", struct("*").alias("row")), **options
    )
    redacted = with_struct_fields(
        annotated,
        make_text_udf(lambda: _redact_texts, "text string")("text", "pii_spans"),
    )
    return redacted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _redact_texts(texts: pa.Array, spans: pa.Array) -> list:
    def redact(text: str | None, text_spans: list[dict]) -> str | None:
        return text and replace_spans(
            text, [tuple(span.values()) for span in text_spans], _format_placeholder
        )

    return [list(map(redact, texts.to_pylist(), spans.to_pylist()))]


def _format_placeholder(kind: str, length: int) -> str:
    return f"[{kind.upper()}]"
