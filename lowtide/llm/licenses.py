"""License detection for file trees, using only built-in Spark functions.

Headers and license files are matched to templates by the cosine similarity of sparse TF-IDF vectors,
computed with a join on terms. A file without its own notice inherits the license file of its nearest
ancestor directory, resolved with a join on paths.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lowtide.functions.columns import evaluate_once, is_distinct_from
from lowtide.llm.frames import with_lookup_columns, broadcast_if_small
from lowtide.llm.license_templates import LICENSE_TEMPLATES
from lowtide.operators.joins import join_aggregate
from lowtide.workspace import create_literal_df, materialize

UNRECOGNIZED_LICENSE = "LicenseRef-Unrecognized"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|rights reserved|permission|redistribut|public domain"
)
# A line with no letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=\.) (?=\p{Lu})"
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``license_origin`` and ``license_path`` (the declaring file) to each file.

    ``files`` must have a slash-separated ``path`` and a ``text``. Every sentence and paragraph containing a
    legal keyword is compared to the templates, regardless of position, as is the full text of a file named
    like ``LICENSE`` or ``COPYING``. Among passages that reach ``min_similarity``, the one with the highest
    weighted term overlap is selected, with ties broken by license name. A license file with no match is
    labeled ``UNRECOGNIZED_LICENSE`` and still overrides license files in ancestor directories.

    The origin is ``header``, ``license_file``, ``inherited`` or ``none``; for ``none`` the other new columns
    are null. A null text has no notice. A file with a null path neither inherits nor propagates a license.
    Rows with the same path are each evaluated on their own text. All rows and columns are preserved, except
    that existing columns with the four output names are replaced.
    """
    path = col("path").cast("string")
    file_key = struct(path.alias("path"), xxhash64("text").alias("text_hash")).alias(
        "file"
    )
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    text = coalesce(col("text").cast("string"), lit(""))
    candidate_files = files.where(is_license_file | text.rlike(_LEGAL_KEYWORD_PATTERN))
    passages = candidate_files.select(
        file_key,
        explode(_extract_license_passages(text, is_license_file)).alias("text"),
    )
    passages = materialize(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )

    template_index = _build_template_index(files.sparkSession, templates)
    matches = _find_best_matches(
        passages, template_index, len(templates), min_similarity
    )
    declared = materialize(_select_declared_licenses(passages, matches), "declared")
    directory = _parent_directory(path).alias("directory")
    inherited = _resolve_inherited_licenses(
        files.select(directory).distinct(), declared
    )
    scanned = with_lookup_columns(
        files,
        (file_key, _build_license_lookup(declared, "file")),
        (directory, _build_license_lookup(inherited, "directory")),
    )
    return scanned.withColumn("license_origin", coalesce("license_origin", lit("none")))


def _build_license_lookup(declared: DataFrame, join_key: str) -> DataFrame:
    provenance_columns = col("origin").alias("license_origin"), col(
        "declared.path"
    ).alias("license_path")
    lookup = declared.select(
        join_key, "declared.license", "declared.similarity", *provenance_columns
    )
    return broadcast_if_small(
        lookup, "licenses", 64 + octet_length(to_json(struct(*lookup.columns)))
    )


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    segments = concat(
        split(text, _SENTENCE_BREAK_PATTERN), split(text, _PARAGRAPH_BREAK_PATTERN)
    )
    full_text = array_compact(array(when(is_license_file, text)))
    # A notice may cover several paragraphs, so also extract the span from the first to the last line with a keyword.
    span = regexp_extract(
        text,
        rf"(?sm)^[^\n]*?(?:{_LEGAL_KEYWORD_PATTERN})(?:.*(?:{_LEGAL_KEYWORD_PATTERN}))?[^\n]*",
        0,
    )
    return array_union(
        F.filter(
            array_append(segments, span),
            lambda segment: segment.rlike(_LEGAL_KEYWORD_PATTERN),
        ),
        full_text,
    )


def _compute_term_frequencies(texts: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return one row per distinct unigram and bigram of each text, with its log-scaled term frequency ``tf``.

    Terms are sorted and counted within each row to avoid a shuffle.
    """

    def build_sorted_terms(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def compute_frequencies(run_ends: Column) -> Column:
            run_lengths = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
            )
            return zip_with(
                run_ends,
                run_lengths,
                lambda end, count: struct(terms[end], 1 + log(count)),
            )

        last_indices = transform(
            terms, lambda term, i: when(is_distinct_from(term, get(terms, i + 1)), i)
        )
        return evaluate_once(array_compact(last_indices), compute_frequencies)

    words = regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)
    return texts.select(
        *key_columns,
        inline(
            evaluate_once(evaluate_once(words, build_sorted_terms), count_terms)
        ).alias("term", "tf"),
    )


def _idf(licenses_with_term: Column, num_licenses: int) -> Column:
    return 1 + log((1 + num_licenses) / (1 + licenses_with_term))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index with each ``term``, its ``idf`` and its ``postings`` in the L2-normalized templates."""
    texts_by_license = {
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in templates.items()
    }
    templates_df = (
        create_literal_df(spark, wordings=json.dumps(texts_by_license))
        .select(
            explode(from_json("wordings", "map<string, array<string>>")).alias(
                "license", "texts"
            )
        )
        .select("license", posexplode("texts").alias("template", "text"))
    )
    idf = _idf(
        size(collect_set("license").over(Window.partitionBy("term"))), len(templates)
    )
    weight = col("tf") * col("idf")
    template_index = (
        _compute_term_frequencies(templates_df, ["license", "template"])
        .withColumn("idf", idf)
        .withColumn(
            "unit",
            weight
            / sqrt(
                F.sum(weight * weight).over(Window.partitionBy("license", "template"))
            ),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("license", "template", "unit")).alias("postings"))
    )
    return broadcast_if_small(template_index, "templates", 64 + 64 * size("postings"))


def _find_best_matches(
    passages: DataFrame,
    template_index: DataFrame,
    num_licenses: int,
    min_similarity: float,
) -> DataFrame:
    """Return the best ``license`` per matching passage, with its ``similarity`` and dot product (``evidence``)."""
    # Out-of-vocabulary terms, such as the names and years in a notice, get the IDF of a fairly common term.
    weight = col("tf") * coalesce("idf", _idf(lit(num_licenses / 4), num_licenses))

    def compute_term_weights(texts: DataFrame, *key_columns: str) -> DataFrame:
        return (
            _compute_term_frequencies(texts, list(key_columns))
            .join(template_index, "term", "left")
            .withColumn("weight", weight)
        )

    # The in-vocabulary fraction of the norm is an upper bound on cosine similarity. Use it to prune ordinary prose.
    squared_weight = col("weight") ** 2
    candidates = (
        compute_term_weights(passages, "passage")
        .groupBy("passage")
        .agg(
            sqrt(F.sum(squared_weight)).alias("norm"),
            sqrt(F.sum(when(isnotnull("idf"), squared_weight))).alias("known"),
        )
        .where(F.round(col("known") / col("norm"), 6) >= min_similarity)
    )
    dot_product = F.sum(col("weight") * col("unit"))
    similarities = (
        compute_term_weights(passages.join(candidates, "passage"), "passage", "norm")
        .select("passage", "weight", "norm", inline("postings"))
        .groupBy("passage", "license", "template")
        .agg(
            F.round(dot_product / F.max("norm"), 6).alias("similarity"),
            F.round(dot_product, 6).alias("evidence"),
        )
        .where(col("similarity") >= min_similarity)
    )
    closest = F.min(
        struct(-col("similarity"), "license", "similarity", "evidence")
    ).alias("closest")
    best_matches = similarities.groupBy("passage").agg(closest)
    return best_matches.select(
        "passage", "closest.license", "closest.similarity", "closest.evidence"
    )


def _select_declared_licenses(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each ``file`` with its own ``declared`` license, as a struct that sorts highest evidence first."""
    is_license_file = col("file.path").rlike(_LICENSE_FILE_PATTERN)
    return (
        passages.join(matches, "passage", "left")
        .where(isnotnull("license") | is_license_file)
        .fillna({"license": UNRECOGNIZED_LICENSE, "similarity": 0.0, "evidence": 0.0})
        .groupBy("file")
        .agg(
            F.min(struct(-col("evidence"), "license", "similarity", "file.path")).alias(
                "declared"
            )
        )
        .withColumn("origin", when(is_license_file, "license_file").otherwise("header"))
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalized parent directory with a trailing slash, or an empty string at the root."""
    return regexp_replace(
        regexp_replace(path, r"(?<![^/])\.?/", ""), r"(?<![^/])[^/]*+\z", ""
    )


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Resolve each ``directory`` to its own license file's declaration, falling back to its nearest ancestor's."""
    licensed_directories = (
        declared.where(col("origin") == "license_file")
        .groupBy(_parent_directory(col("file.path")).alias("ancestor"))
        .agg(F.min("declared").alias("declared"))
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    ancestors = transform(
        depths,
        lambda depth: concat(
            call_function("substring_index", "directory", lit("/"), depth),
            when(depth > 0, "/").otherwise(""),
        ),
    )
    ancestor_licenses = join_aggregate(
        directories.withColumn("ancestor", explode(ancestors)),
        licensed_directories,
        ["ancestor"],
    )
    nearest = max_by("declared", length("ancestor")).alias("declared")
    return ancestor_licenses.groupBy("directory").agg(
        nearest, lit("inherited").alias("origin")
    )
