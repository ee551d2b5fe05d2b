"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from excerpts of its texts. A text is compressed
with every dictionary and assigned to the language that gives the smallest output.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from lowtide.llm.frames import make_text_udf, with_struct_fields

UNDETERMINED_LANGUAGE = "und"

_LETTER_PATTERN = r"\p{L}"
_ASCII_NON_LETTERS_AS_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_COMPRESSION_LEVEL = 5
# Compress the full text in independent chunks; otherwise a long text matches itself more than the dictionary.
_CHUNK_BYTES = 2048


def train_dictionaries(
    labelled: DataFrame,
    excerpts_per_language: int = 512,
    excerpt_chars: int = 256,
    max_languages: int = 200,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded, deterministic sample of its ``text`` values.

    Texts are split into excerpts of ``excerpt_chars`` characters, and up to ``excerpts_per_language`` are
    sampled by hash, so duplicates count once. Rows with no language or no letters are skipped. Raises
    ``ValueError`` for more than ``max_languages`` languages, which bounds the data collected and broadcast.
    """
    valid_rows = labelled.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    excerpts = valid_rows.select(
        "lang", explode(_sample_excerpts(excerpt_chars)).alias("excerpt")
    )
    excerpt_hash = xxhash64("excerpt")
    limit = max_languages * excerpts_per_language
    samples = (
        excerpts.where(col("excerpt").rlike(_LETTER_PATTERN))
        .groupBy("lang", pmod(excerpt_hash, lit(excerpts_per_language)).alias("place"))
        .agg(min_by("excerpt", excerpt_hash).alias("excerpt"))
        .limit(limit + 1)
        .collect()
    )
    by_language: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(samples):
        by_language.setdefault(lang, []).append(excerpt)
    if len(by_language) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return {
        lang: _normalize_text(" ".join(texts)) for lang, texts in by_language.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language from the full ``text`` only, adding ``lang_pred``, ``score`` and ``rejected`` columns.

    The score is the margin: the fraction of bytes the best dictionary saves over the second best, or over
    no dictionary if only one language is known. Margins below ``min_margin`` are rejected, which is typical of
    very short texts and unknown languages. Ties go to the first language in code point order. Text that is
    null or has no letters is labelled ``und``, scored 0 and rejected, as is all text if ``dictionaries`` is empty.
    All rows and other columns are preserved; existing columns with these three names are overwritten.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    classify = make_text_udf(
        lambda: _make_classifier(broadcast_dicts.value),
        "lang_pred string, score double",
    )
    text = col("text").cast("string")
    scored = with_struct_fields(docs, classify(when(text.rlike(_LETTER_PATTERN), text)))
    return scored.withColumn(
        "rejected",
        (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED_LANGUAGE),
    )


def _sample_excerpts(length: int, per_text: int = 4) -> Column:
    """Return up to ``per_text`` distinct excerpts, at offsets derived from the text's hash."""
    num_chunks = greatest(floor(F.length("text") / length), lit(1))
    starts = (
        pmod(pmod(xxhash64("text"), num_chunks) + i, num_chunks) * length + 1
        for i in range(per_text)
    )
    return array_distinct(
        array(*(substring("text", start.cast("int"), length) for start in starts))
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, collapse ASCII non-letters to single spaces, and mix each byte with the previous one.

    Mixing preserves matching substrings but flattens the byte distribution. Otherwise, encoding a word with
    few distinct letters as literals can be cheaper than referencing it in the correct dictionary.
    """
    words = b" ".join(
        [
            b"",
            *text.lower().encode().translate(_ASCII_NON_LETTERS_AS_SPACES).split(),
            b"",
        ]
    )
    codes = np.frombuffer(words, np.uint8)
    return (codes[1:] + codes[:-1] * np.uint8(37)).tobytes()


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    # Zstandard ignores a dictionary of fewer than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _make_classifier(dictionaries: dict[str, bytes]) -> Callable[[pa.Array], list]:
    compressors = {
        lang: _make_compressor(content) for lang, content in dictionaries.items()
    }
    baseline_compressor = _make_compressor(b"")

    def compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
        return sum(
            len(compressor.compress(data[i : i + _CHUNK_BYTES]))
            for i in range(0, len(data), _CHUNK_BYTES)
        )

    def classify(text: str | None) -> tuple[str, float]:
        if text is None or not compressors:
            return UNDETERMINED_LANGUAGE, 0.0
        data = _normalize_text(text)
        (best_size, lang), *others = sorted(
            (compressed_size(compressor, data), lang)
            for lang, compressor in compressors.items()
        )
        next_best_size = (
            others[0][0] if others else compressed_size(baseline_compressor, data)
        )
        return lang, max(1 - best_size / next_best_size, 0.0)

    return lambda texts: list(zip(*map(classify, texts.to_pylist())))
