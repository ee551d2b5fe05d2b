"""Quality rules by distribution divergence, in built-in functions only.

Prose in a language uses character classes and common words in steady proportions. Shouting, symbol
noise, menus and keyword lists do not, which shows in their Jensen-Shannon distance to the language's
reference histograms. Scoring looks at each document alone and shuffles nothing.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    from_json,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lowtide.functions.columns import evaluate_once
from lowtide.llm.frames import with_struct_fields, split_words
from lowtide.llm.text_statistics import (
    NUM_CHARACTER_CLASSES,
    character_counts,
    duplicate_line_count,
    jensen_shannon_distance,
    strip_common_characters,
    repeated_word_count,
    symbol_count,
)

_MIN_SHARE = 1e-4
_DISTANCE_COLUMNS = ("character_distance", "word_distance")
_PROFILES_SCHEMA = "array<struct<lang: string, characters: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's shares of the character classes, its common ``words``, and their ``shares`` with the rest's."""

    lang: str | None
    characters: list[float]
    words: list[str]
    shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """What a kept document must meet.

    A distance counts only once the text has its minimum length, and its limit is wider for short texts:
    by the chance variation of few words, and by ``stray_chars``, as of a phone number or an address.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    min_chars_for_distance: int = 200
    stray_chars: int = 60
    max_word_distance: float = 0.25
    min_words_for_distance: int = 50


def build_language_profiles(
    docs: DataFrame,
    common_words: int = 16,
    min_chars: int = 2000,
    max_languages: int = 200,
) -> list[LanguageProfile]:
    """Count the reference histograms of each ``lang`` over all its texts. A null language is one of them.

    A character class gets its median share among the texts, which junk in the corpus barely moves.
    The ``max_languages`` largest languages that have ``min_chars`` characters get a profile, which bounds
    what is collected. Equally common words are taken by code point.
    """
    text, length = col("text"), F.length("text")
    texts = docs.select(col("lang").cast("string"), text.cast("string")).where(
        length > 0
    )
    counted = texts.withColumn(
        "counts",
        evaluate_once(
            strip_common_characters(text), lambda rarer: character_counts(text, rarer)
        ),
    )
    # In thousandths a share has few values, so the exact median needs little memory however large the language.
    medians = [
        F.median(F.round(col("counts")[place] / length, 3))
        for place in range(NUM_CHARACTER_CLASSES)
    ]
    characters = counted.groupBy("lang").agg(
        array(*medians).alias("medians"), F.sum(length).alias("n_chars")
    )
    largest = characters.where(col("n_chars") >= min_chars).orderBy(
        desc("n_chars"), "lang"
    )
    languages = largest.limit(max_languages).collect()
    chosen = col("lang").isNull() | col("lang").isin(
        [language.lang for language in languages]
    )
    top = _find_most_common_words(texts.where(chosen), common_words).collect()

    profiles = []
    for language in languages:
        every_word, *common = sorted(
            (row for row in top if row.lang == language.lang), key=lambda row: row.rank
        )
        shares = [row.uses / every_word.uses for row in common]
        smoothed = [median + _MIN_SHARE for median in language.medians]
        profiles.append(
            LanguageProfile(
                lang=language.lang,
                characters=[share / sum(smoothed) for share in smoothed],
                words=[row.word for row in common],
                shares=[*shares, max(1.0 - sum(shares), 0.0)],
            )
        )
    return profiles


def _find_most_common_words(texts: DataFrame, count: int) -> DataFrame:
    """Each language's top words by ``rank``, after the empty word, whose ``uses`` are those of all words."""
    worded = texts.select("lang", split_words("text").alias("words"))
    words = worded.select(
        "lang", size("words").alias("size"), array_append("words", "").alias("words")
    )
    return (
        words.select("lang", "size", explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum(when(col("word") == "", col("size")).otherwise(1)).alias("uses"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word")),
        )
        .where(col("rank") <= count + 1)
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's counts, its two distances, the ``reason`` that it fails if any, and whether it is ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` says that the text is too short or too repetitive. ``character_distance`` and
    ``word_distance`` are to the profile of its ``lang``, or to the nearest one if that is null or has
    no profile. Without profiles or words they are null and fail nothing. A null text counts as empty,
    and so fails. All rows and other columns stay, except columns of the new names.
    """
    known = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_SCHEMA
    )
    own = F.filter(known, lambda profile: profile["lang"] == col("lang").cast("string"))
    candidates = evaluate_once(
        own, lambda found: when(size(found) > 0, found).otherwise(known)
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    text = coalesce(col("text").cast("string"), lit(""))
    parts = struct(
        text.alias("text"),
        split_words(text).alias("words"),
        strip_common_characters(text).alias("rarer"),
    )
    measured = with_struct_fields(
        docs,
        evaluate_once(
            parts, lambda found: _compute_quality_metrics(found, candidates, vocabulary)
        ),
    )

    n_words = col("n_words")
    n_chars = col("word_chars")
    # A squared distance rises by half the share of stray characters, and by chance by bins / (8 n ln 2).
    bins = max((len(profile.words) for profile in profiles), default=0)
    character_limit = sqrt(
        rules.max_character_distance**2
        + try_divide(lit(rules.stray_chars / 2), n_chars)
    )
    word_limit = sqrt(
        rules.max_word_distance**2 + try_divide(lit(bins / (8 * math.log(2))), n_words)
    )
    failures = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "odd_characters": (n_chars >= rules.min_chars_for_distance)
        & (col("character_distance") > character_limit),
        "odd_words": (n_words >= rules.min_words_for_distance)
        & (col("word_distance") > word_limit),
    }
    reason = coalesce(*(when(fails, name) for name, fails in failures.items()))
    base_failed = failures["too_short"] | failures["repetitive"]
    return measured.withColumns(
        {"base_failed": base_failed, "reason": reason, "kept": reason.isNull()}
    )


def _compute_quality_metrics(
    parts: Column, profiles: Column, vocabulary: list[str]
) -> Column:
    text = parts["text"]
    words = parts["words"]
    rarer = parts["rarer"]
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": symbol_count(rarer),
        "n_dup_lines": duplicate_line_count(text),
        "n_repeat_words": repeated_word_count(words),
    }
    histograms = struct(
        character_counts(text, rarer).alias("characters"),
        when(size(words) > 0, F.length(text)).alias("n_chars"),
        F.filter(words, lambda word: word.isin(vocabulary)).alias("common"),
        size(words).alias("n_words"),
    )
    nearest = evaluate_once(
        histograms,
        lambda seen: array_min(
            transform(profiles, lambda own: _compute_profile_distances(seen, own))
        ),
    )
    named = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return evaluate_once(
        nearest,
        lambda found: struct(
            *named, *(found[name].alias(name) for name in _DISTANCE_COLUMNS)
        ),
    )


def _compute_profile_distances(seen: Column, profile: Column) -> Column:
    common = seen["common"]
    each = transform(
        profile["words"], lambda word: size(common) - size(array_remove(common, word))
    )
    word_counts = evaluate_once(
        each,
        lambda counts: array_append(
            counts, aggregate(counts, seen["n_words"], lambda rest, n: rest - n)
        ),
    )
    return struct(
        jensen_shannon_distance(word_counts, seen["n_words"], profile["shares"]).alias(
            "word_distance"
        ),
        jensen_shannon_distance(
            seen["characters"], seen["n_chars"], profile["characters"]
        ).alias("character_distance"),
    )
