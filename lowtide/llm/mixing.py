"""Mixing sources to target weights by a low-discrepancy schedule, in built-in functions only.

Each source's documents are shuffled, laid end to end and cut into blocks of equally many words. The
mix is a row of *slots* that hold one block each. Slot ``i`` gets the golden-ratio point ``i / phi``
modulo 1, and belongs to the source in whose stretch of the cumulative weights that point falls. A
source's slots are ranked, and each rank is joined to one of its blocks. Golden-ratio points fill the
interval evenly at every length, so any stretch of the mix has nearly the target weights.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lowtide.functions.columns import ColumnOrName, as_column, evaluate_once
from lowtide.llm.frames import WHITESPACE_PATTERN, WORD_PATTERN, row_key, split_words
from lowtide.operators.series import preceding_frame, unbounded_frame
from lowtide.workspace import materialize, materialize_with_metrics

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_POINTS_PER_BUCKET = 64
# A prime above any number of blocks, so that multiplying by it permutes a source's blocks.
_BLOCK_STRIDE = 1_000_000_000_000_037


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, without its texts.

    ``documents`` has, per input row: ``doc_id``, ``source``, its ``size`` in words, the ``source_size``, the
    source's ``target``, and the words ``taken`` from it, repeats counted.

    ``pieces`` is the ``schedule`` with the key and the number of each piece's input row.
    """

    documents: DataFrame
    pieces: DataFrame

    @property
    def schedule(self) -> DataFrame:
        """One row per piece of a document in a block: its place in the mix, and its words from ``start`` to ``end``."""
        return self.pieces.select(
            "slot", "position", "source", "doc_id", "epoch", "start", "end"
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times all words, in which each ``source`` has its weight.

    ``weights`` names sources, the others weighing nothing, or is a pattern that repeats over the sources
    in code point order. A target stops at ``max_epochs`` times the source's size, and the excess goes
    to the other sources by weight. Each source gives its target to the nearest word, so its last
    block is short and may cut a document. Every epoch is shuffled anew, alike for the same ``seed``.

    A null source is a source, the last. A null or empty text has size 0 and is never taken. Repeated
    rows and rows with a null id are documents like any other. Other columns are ignored.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "A mix needs weights and a share that are not negative, an epoch and a word per block"
        )
    sized = docs.select(
        row_key().alias("row_key"),
        col("source").cast("string"),
        size(split_words(col("text").cast("string"))).cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sized, corpus = materialize_with_metrics(sized, "sizes", rows=F.count("*"))
    sources, mix = materialize_with_metrics(
        _with_block_counts(
            _compute_source_targets(sized, weights, share, max_epochs), block_words
        ),
        "targets",
        slots=coalesce(F.sum("blocks"), lit(0)),
    )
    sized = sized.join(
        sources.withColumnRenamed("source", "name"),
        col("source").eqNullSafe(col("name")),
    )
    pieces = _split_into_blocks(sized, corpus["rows"], block_words, seed)
    pieces = materialize(
        pieces.join(_assign_slots(sources, mix["slots"]), ["source_number", "block"]),
        "schedule",
    )

    taken = pieces.groupBy("row").agg(F.sum(col("end") - col("start")).alias("taken"))
    return MixPlan(
        documents=sized.join(taken, "row", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        ),
        pieces=pieces.withColumn("doc_id", col("row_key.doc_id")),
    )


def materialize_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The schedule with each piece's ``text``, white space kept. Sort by ``slot`` and ``position`` to read the mix."""
    pieces = mix.pieces.groupBy("row_key", "row").agg(
        collect_list(struct(*mix.schedule.columns)).alias("pieces")
    )
    texts = docs.select(
        row_key().alias("row_key"), col("text").cast("string")
    ).dropDuplicates(["row_key"])

    def cut(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            own = F.slice(
                words,
                (piece["start"] + 1).cast("int"),
                (piece["end"] - piece["start"]).cast("int"),
            )
            return piece.withField("text", concat_ws("", own))

        return transform("pieces", with_text)

    spaced_words = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return texts.join(pieces, "row_key").select(
        inline(evaluate_once(spaced_words, cut))
    )


def golden_ratio_stride(slots: int) -> int:
    """A whole number near ``slots / phi`` whose multiples, modulo ``slots``, reach every point once.

    Rounding the golden-ratio points to this grid gives each source exactly as many slots as it has
    blocks. The nearby step with the smallest continued fraction spreads its points most evenly.
    """

    def unevenness(step: int) -> float:
        total, larger, smaller = 0, slots, step
        while smaller:
            total, larger, smaller = (
                total + larger // smaller,
                smaller,
                larger % smaller,
            )
        return total if larger == 1 else math.inf

    ideal = round(slots / _GOLDEN_RATIO)
    return min(
        range(max(ideal - 64, 1), ideal + 65),
        key=lambda step: (unevenness(step), abs(step - ideal)),
    )


def _compute_source_targets(
    sized: DataFrame, weights: Mapping | Sequence, share: float, max_epochs: int
) -> DataFrame:
    """One row per source with its ``target``. These windows see one row per source."""
    by_name = Window.orderBy(asc_nulls_last("source"))
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*named, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            col("source_number") % len(weights)
        ]
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_number", row_number().over(by_name) - 1)
        .withColumns({"weight": weight, "cap": max_epochs * col("source_size")})
    )
    # Sources fill up in order of cap per weight. Each row tries the level of words per weight that holds
    # if just the sources before it are full. Every wrong try is too low, so the greatest is the answer.
    filling = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_number"
    )
    left_over = share * F.sum("source_size").over(
        unbounded_frame(filling)
    ) - _sum_preceding("cap", filling)
    open_weight = F.sum("weight").over(unbounded_frame(filling)) - _sum_preceding(
        "weight", filling
    )
    tried = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(left_over, open_weight))
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return tried.withColumn("target", least("cap", level * col("weight"))).drop(
        "weight", "cap", "level"
    )


def _with_block_counts(sources: DataFrame, block_words: int) -> DataFrame:
    return (
        sources.withColumn("wanted", F.round("target").cast("bigint"))
        .withColumn("blocks", _div(col("wanted") + block_words - 1, block_words))
        .withColumn(
            "first_point", _sum_preceding("blocks", Window.orderBy("source_number"))
        )
    )


def _assign_slots(sources: DataFrame, count: int) -> DataFrame:
    """Every ``slot`` with its ``source_number`` and the ``block`` that goes there."""
    point = _multiply_mod("id", golden_ratio_stride(count), lit(max(count, 1)))
    points = sources.sparkSession.range(count).select(
        col("id").alias("slot"), point.alias("point")
    )
    # Buckets of points turn the search for a point's stretch into an equi-join.
    last_point = col("first_point") + col("blocks") - 1
    buckets = sequence(
        _div("first_point", _POINTS_PER_BUCKET), _div(last_point, _POINTS_PER_BUCKET)
    )
    slots = (
        points.withColumn("bucket", _div("point", _POINTS_PER_BUCKET))
        .join(
            sources.where("blocks > 0").withColumn("bucket", explode(buckets)), "bucket"
        )
        .where(col("point").between(col("first_point"), last_point))
        .select(
            "slot",
            "source_number",
            "blocks",
            _div("slot", math.isqrt(count) + 1).alias("slice"),
        )
    )
    ranked = _with_offset(slots, ["slot"], lit(1))
    return ranked.select(
        "slot",
        "source_number",
        _multiply_mod("offset", _BLOCK_STRIDE, "blocks").alias("block"),
    )


def _split_into_blocks(
    sized: DataFrame, rows: int, block_words: int, seed: int
) -> DataFrame:
    """Lay each source's epochs end to end, up to the words it wants, and cut that into blocks."""
    slices = math.isqrt(rows) + 1
    epochs = sequence(lit(0), _div(col("wanted") - 1, col("source_size")).cast("int"))
    shuffled = (
        sized.where("size > 0 AND wanted > 0")
        .select(
            "row",
            "row_key",
            "source",
            "source_number",
            "size",
            "wanted",
            explode(epochs).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row_key"))
        .withColumn("slice", col("epoch") * slices + pmod("draw", lit(slices)))
    )
    offset = col("offset")
    stop = least(offset + col("size"), "wanted")
    laid = _with_offset(shuffled, ["draw", "row"], col("size")).where(offset < stop)
    cut = laid.withColumn(
        "block",
        explode(sequence(_div(offset, block_words), _div(stop - 1, block_words))),
    )
    block_start = col("block") * block_words
    first = greatest(offset, block_start)
    end = least(stop, block_start + block_words) - offset
    pieces = cut.withColumns(
        {"position": first - block_start, "start": first - offset, "end": end}
    )
    return pieces.drop("size", "wanted", "draw", "offset")


def _with_offset(rows: DataFrame, order: list[str], amount: Column) -> DataFrame:
    """Add ``offset``: the ``amount`` of the source's earlier rows, by ``slice`` and then by ``order``.

    One window sees a slice and the other a row per slice, so a hot source never meets in one task.
    """
    slice_key = ["source_number", "slice"]
    by_slice = Window.partitionBy("source_number").orderBy("slice")
    totals = rows.groupBy(*slice_key).agg(F.sum(amount).alias("total"))
    carried = totals.select(
        *slice_key, _sum_preceding("total", by_slice).alias("carried")
    )
    within = _sum_preceding(amount, Window.partitionBy(*slice_key).orderBy(*order))
    return (
        rows.join(carried, slice_key)
        .withColumn("offset", col("carried") + within)
        .drop("slice", "carried")
    )


def _sum_preceding(amount: ColumnOrName, window: WindowSpec) -> Column:
    return coalesce(F.sum(amount).over(preceding_frame(window)), lit(0))


def _div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    return call_function("div", as_column(dividend), lit(divisor))


def _multiply_mod(value: str, factor: int, modulus: ColumnOrName) -> Column:
    return (col(value).cast("decimal(18,0)") * factor % as_column(modulus)).cast(
        "bigint"
    )
