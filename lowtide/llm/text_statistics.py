"""Text quality statistics, implemented as built-in per-row expressions that require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lowtide.functions.columns import evaluate_once
from lowtide.llm.frames import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
# The character histogram classes are, in order: the letters a-z, spaces, the classes below, and everything else.
# Each character is counted in the first class it matches.
RARE_CHAR_CLASS_PATTERNS = {
    "line ends and tabs": r"[\x09-\x0D]",
    "upper case": r"\p{Lu}",
    "other letters": r"[\p{L}\p{M}]",
    "punctuation": "[.,]",
    "digits": r"\p{N}",
}
NUM_CHARACTER_CLASSES = len(RARE_CHAR_CLASS_PATTERNS) + 3


def strip_common_characters(text: Column) -> Column:
    """Remove spaces and the letters a-z. The result is short, so further regex passes are cheap."""
    return regexp_replace(text, "[a-z ]+", "")


def symbol_count(text: Column) -> Column:
    """Count the characters that match ``SYMBOL_PATTERN``."""
    return regexp_count(text, lit(SYMBOL_PATTERN))


def duplicate_line_count(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def repeated_word_count(words: Column, width: int = 3) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words, including the first occurrence.

    Each n-gram's hash and position are packed into one integer. Sorting these is cheap and leaves only
    a few candidates to be sorted and compared by their text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset if offset else start] for offset in range(width)]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return size(
            array_distinct(
                flatten(
                    transform(starts, lambda start: sequence(start, start + width - 1))
                )
            )
        )

    packed_keys = transform(
        sequence(lit(0), size(words) - width),
        lambda start: shiftleft(xxhash64(*ngram_at(start)), 31).bitwiseOR(
            start.cast("bigint")
        ),
    )
    candidates = _filter_duplicates(
        packed_keys, lambda packed_key: shiftright(packed_key, 31)
    )
    duplicates = _filter_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return when(
        size(words) > width, count_covered_words(duplicates["start"])
    ).otherwise(0)


def character_counts(text: Column, rare_chars: Column) -> Column:
    """Count the characters in each class. ``rare_chars`` must be ``strip_common_characters(text)``."""

    def count_by_pattern(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return evaluate_once(
            regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: array_prepend(
                count_by_pattern(stripped, patterns[1:]),
                length(remaining) - length(stripped),
            ),
        )

    def build_histogram(non_space_count: Column) -> Column:
        common_counts = array(
            non_space_count - length(rare_chars), length(text) - non_space_count
        )
        return concat(
            common_counts,
            count_by_pattern(rare_chars, list(RARE_CHAR_CLASS_PATTERNS.values())),
        )

    return evaluate_once(length(replace(text, lit(" "))), build_histogram)


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the distance between ``counts / total`` and ``reference_probs``, from 0 (identical) to 1 (disjoint)."""

    def divergence_term(count: Column, q: Column) -> Column:
        p = count / total
        return sum(
            when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )

    divergence = (
        aggregate(
            zip_with(counts, reference_probs, divergence_term),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        / 2
    )
    return when(total > 0, sqrt(greatest(divergence, lit(0.0))))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return evaluate_once(sort_array(items), keep_adjacent_duplicates)
