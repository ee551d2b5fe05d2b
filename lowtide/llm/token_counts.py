"""Token counts per section or field, attributed using the tokenizer's offset mapping.

Encoding sections separately gives counts that do not sum to the count for the full text. Instead, each
text is encoded once, the tokens' character spans are interval-joined to the sections, and a token
that crosses a boundary is allocated by one of these rules:

- ``largest_overlap``: to the section with the most of its characters; ties go to the earliest section.
- ``first_character``: to the section in which it starts.
- ``proportional``: to every section it overlaps, in proportion to the overlap in characters.

Gaps outside all sections are treated like sections, and their tokens are reported as unassigned, so the
section and unassigned counts always sum to the total. Tokens are never shuffled.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    struct,
)

from lowtide.functions.columns import ColumnOrName, as_column, evaluate_once
from lowtide.llm.frames import make_text_udf, with_struct_fields
from lowtide.llm.vocabularies import Vocabulary
from lowtide.llm.words import counts_to_offsets, concat_ranges

ALLOCATION_RULES = ("largest_overlap", "first_character", "proportional")
SENTENCE_PATTERN = r"[^.!?\n]+[.!?\s]*|[.!?\s]+"
LINE_PATTERN = r"[^\n]+\n?|\n"

_SECTION_FIELDS = ["start", "end", "n_tokens", "n_crossing"]
_RESULT_SCHEMA = (
    "n_tokens bigint, n_unassigned double, "
    "sections array<struct<start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>>"
)


def count_tokens_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SENTENCE_PATTERN,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Add ``n_tokens``, ``n_unassigned`` and ``sections``, with one section per match of ``pattern`` in ``text``.

    Each section has ``start`` and ``end`` offsets in code points, ``n_tokens``, and ``n_crossing``, the number
    of tokens that cross its boundaries. A null text is treated as empty: no tokens and no sections. All rows
    and columns are preserved, except that existing columns with the three output names are replaced.
    """
    section_regex = re.compile(pattern)
    count_udf = _make_token_count_udf(
        docs,
        vocabulary,
        rule,
        lambda text: [match.span() for match in section_regex.finditer(text)],
    )
    return with_struct_fields(docs, count_udf("text"))


def count_tokens_by_span(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spans: ColumnOrName,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Like ``count_tokens_by_section``, but for an array column of (``start``, ``end``) structs, preserving order.

    Spans are clipped to the text. Where spans overlap, the shared characters go to the one that starts first.
    A null array has no spans; a span that is null, has a null endpoint or ends before it starts is empty.
    """
    count_udf = _make_token_count_udf(docs, vocabulary, rule, _normalize_spans)
    return with_struct_fields(docs, count_udf("text", as_column(spans).alias("spans")))


def count_tokens_by_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest_overlap",
) -> DataFrame:
    """Count the tokens in ``fields`` joined by ``separator``, as a model would see the record.

    Adds ``n_tokens``, ``n_unassigned`` (tokens allocated to separators) and ``field_tokens``, a map from field
    name to token count. A null field is omitted from the text, along with its separator, and has no tokens.
    """
    values = [col(name).cast("string") for name in fields]
    spans = []
    for position, value in enumerate(values, 1):
        end = length(concat_ws(separator, *values[:position]))
        spans.append(struct((end - length(value)).alias("start"), end.alias("end")))
    token_counts = _make_token_count_udf(records, vocabulary, rule, _normalize_spans)(
        concat_ws(separator, *values), array(*spans).alias("spans")
    )

    def with_field_tokens(result: Column) -> Column:
        field_tokens = map_from_arrays(
            lit(list(fields)), result["sections"]["n_tokens"]
        )
        return result.withField("field_tokens", field_tokens).dropFields("sections")

    return with_struct_fields(records, evaluate_once(token_counts, with_field_tokens))


def _normalize_spans(
    text: str, spans: list[dict | None] | None
) -> list[tuple[int, int]]:
    endpoints = (
        (span["start"], span["end"]) if span else (None, None) for span in spans or []
    )
    return [(0, 0) if None in pair else pair for pair in endpoints]


def _make_token_count_udf(
    docs: DataFrame, vocabulary: Vocabulary, rule: str, get_spans: Callable
) -> Callable[..., Column]:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_counter() -> Callable[..., list]:
        encode = broadcast_vocabulary.value.encoder()

        def count_row(text: str, *extra_args) -> tuple:
            edges, span_indices = _split_into_intervals(
                np.array(get_spans(text, *extra_args), np.int64).reshape(-1, 2),
                len(text),
            )
            starts, ends = encode(text)
            n_tokens, n_crossing = _allocate_tokens(starts, ends, edges, rule)
            return (
                len(starts),
                n_tokens[::2].sum(),
                edges[span_indices],
                edges[span_indices + 1],
                n_tokens[span_indices],
                n_crossing[span_indices],
            )

        def count_batch(texts: pa.Array, *extra_columns: pa.Array) -> list:
            rows = map(
                count_row,
                texts.fill_null("").to_pylist(),
                *(column.to_pylist() for column in extra_columns),
            )
            totals, unassigned, *fields = zip(*rows)
            sections = pa.StructArray.from_arrays(
                [np.concatenate(field) for field in fields], _SECTION_FIELDS
            )
            offsets = counts_to_offsets([len(starts) for starts in fields[0]]).astype(
                np.int32
            )
            return [totals, unassigned, pa.ListArray.from_arrays(offsets, sections)]

        return count_batch

    return make_text_udf(make_counter, _RESULT_SCHEMA)


def _split_into_intervals(
    spans: np.ndarray, text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text into alternating gap and span intervals, returning their edges and each span's interval index."""
    order = np.argsort(spans[:, 0], kind="stable")
    inner_edges = np.maximum.accumulate(np.clip(spans[order].ravel(), 0, text_length))
    return np.concatenate(([0], inner_edges, [text_length])), 2 * np.argsort(order) + 1


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join tokens to the intervals they overlap, and return the allocated and crossing token counts per interval."""
    # Assign a zero-width token, such as an inserted word boundary marker, to the next character.
    starts = np.minimum(starts, edges[-1] - 1)
    ends = np.maximum(ends, starts + 1)
    first_interval = np.searchsorted(edges, starts, "right") - 1
    intervals_per_token = np.searchsorted(edges, ends, "left") - first_interval
    token_idx = np.repeat(np.arange(len(starts)), intervals_per_token)
    interval_idx = concat_ranges(first_interval, intervals_per_token)
    overlap = np.minimum(ends[token_idx], edges[interval_idx + 1]) - np.maximum(
        starts[token_idx], edges[interval_idx]
    )
    if rule == "first_character":
        weights = interval_idx == first_interval[token_idx]
    elif rule == "proportional":
        weights = overlap / (ends - starts)[token_idx]
    else:
        priority = overlap * len(edges) - interval_idx
        weights = (
            priority
            == np.maximum.reduceat(
                priority, counts_to_offsets(intervals_per_token)[:-1]
            )[token_idx]
        )
    is_crossing = (intervals_per_token[token_idx] > 1) & (overlap > 0)
    num_intervals = len(edges) - 1
    return np.bincount(interval_idx, weights, num_intervals).astype(
        np.float64
    ), np.bincount(interval_idx[is_crossing], minlength=num_intervals)
