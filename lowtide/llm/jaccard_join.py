"""Near-duplicate detection using an exact Jaccard similarity join on word shingles (a grouped prefix join).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short *prefixes*.
Sets with the same size and prefix have the same candidates, so they are collapsed into one *group*
(Bouros et al., 2012). Group pairs are pruned by size and positional filters before being expanded
into member pairs, which are verified against their full sets.

A document's set contains its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A
shorter document has a single shingle made of all its words. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from lowtide.llm.frames import broadcast_if_small, join_to_documents, row_key
from lowtide.llm.shingle_sets import min_overlap, build_shingle_sets
from lowtide.operators.components import connected_components
from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize, materialize_with_metrics

PIVOTS_PER_ROUND = (1, 8, 64, 512)
POSTINGS_PER_SALT = 1000
LINKS_PER_TASK = 1_000_000

_GROUP_KEY = ("size", "prefix", "component")
_BYTES_PER_PAIR = 64


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in
    the component). Text that is null or has no words matches nothing. Duplicate rows get the same
    result. A row with a null id adds no edges; it takes the component of a document with an identical
    shingle set, or null if there is none. Other columns are ignored.
    """
    return _classes(docs, shingle_words, threshold).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster. Unclustered rows and all columns are preserved."""
    decisions = (
        _classes(docs, shingle_words, threshold)
        .where(col("component_id").isNotNull())
        .groupBy(
            "row_key", col("doc_id").eqNullSafe(col("component_id")).alias("stays")
        )
        .count()
    )
    return join_to_documents(
        docs,
        decisions.where("count > 1 OR NOT stays").drop("count"),
        _filter_retained_rows,
        "duplicates",
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs are (``left_id``, ``right_id``, ``jaccard``), with each set identified by its smallest document id.
    The mapping is (``doc_id``, ``first_id``), where ``first_id`` is null for an empty set. The number of pairs
    is quadratic in the number of mutually similar texts; ``cluster_near_duplicates`` avoids enumerating them.
    """
    exact_threshold = _to_exact_threshold(shingle_words, threshold)
    sets = build_shingle_sets(docs, shingle_words, exact_threshold)
    edges = _verified(
        _generate_candidate_pairs(
            _build_group_members(sets.ordered, exact_threshold), exact_threshold
        ),
        sets.ordered,
        exact_threshold,
    )
    return edges, sets.documents.select("doc_id", "first_id")


def _filter_retained_rows(docs: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``affected``, plus one row per affected key flagged ``stays``."""
    is_affected = row_key() == affected["row_key"]
    unaffected = docs.join(affected, is_affected, "left_anti")
    if affected.where("stays").isEmpty():
        return unaffected
    # Among duplicates of a retained row, keep the one whose JSON sorts first so the result is deterministic.
    deduplicated = (
        docs.join(affected.where("stays"), is_affected, "left_semi")
        .groupBy(row_key())
        .agg(min_by(struct("*"), to_json(struct("*"))).alias("row"))
    )
    return unaffected.union(deduplicated.select("row.*"))


def _to_exact_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _classes(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Assign clusters in rounds, so that a very large cluster needs only a linear number of comparisons.

    Early rounds compare each set with only a few pivots, using more where a hot shingle still spans several
    components. The final round runs the full join, skipping pairs that are already connected.
    """
    exact_threshold = _to_exact_threshold(shingle_words, threshold)
    sets = build_shingle_sets(docs, shingle_words, exact_threshold)
    members = materialize(_build_group_members(sets.ordered, exact_threshold), "groups")
    parents = members.select(
        col("first_id").alias("node"), col("first_id").alias("parent")
    ).limit(0)
    for num_pivots in PIVOTS_PER_ROUND:
        pairs = broadcast_if_small(
            _generate_pivot_candidates(members, exact_threshold, num_pivots),
            "pairs",
            _BYTES_PER_PAIR,
        )
        if pairs.isEmpty():
            break
        parents = _compute_components(
            _verified(
                pairs, sets.ordered, exact_threshold, few_on_the_right=num_pivots > 1
            ),
            parents,
        )
        members = materialize(_with_group(_with_component(members, parents)), "groups")
    parents = _compute_components(
        _verified(
            _generate_candidate_pairs(members, exact_threshold),
            sets.ordered,
            exact_threshold,
        ),
        parents,
    )
    return _with_component(sets.documents, parents).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        "row_key",
    )


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(
        parents.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    return joined.withColumn("component", coalesce("parent", "first_id")).drop("parent")


def _build_group_members(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set with the shared shingles of its ``prefix``, its ``group``, and a null ``component``."""
    prefix_len = size("shared") - min_overlap(col("size"), threshold) + 1
    members = ordered.select(
        "set_id",
        "first_id",
        "size",
        F.slice("shared", 1, prefix_len.cast("int")).alias("prefix"),
    )
    return _with_group(members.withColumn("component", lit(None).cast("bigint")))


def _with_group(members: DataFrame) -> DataFrame:
    """Add ``group``, a hash of size, prefix and component. Hash collisions only produce extra candidates."""
    return members.withColumn("group", xxhash64(*_GROUP_KEY))


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per group and prefix ``shingle``, with the positional filter's size bound as ``reach``.

    If this is the first shingle that two sets share, only it and later shingles can overlap. That overlap
    can meet the threshold only if the other set's size is at most ``reach``.
    """
    postings = groups.select(
        "*", posexplode(reverse("prefix")).alias("later_in_prefix", "shingle")
    )
    max_overlap = min_overlap(col("size"), threshold) + col("later_in_prefix")
    scaled_overlap = max_overlap * (threshold.numerator + threshold.denominator)
    max_other_size = call_function(
        "div", scaled_overlap, lit(threshold.numerator)
    ) - col("size")
    return postings.withColumn("reach", max_other_size).drop(
        "prefix", "later_in_prefix"
    )


def _is_candidate_pair(other: Column) -> Column:
    """Check that a posting and ``other`` satisfy each other's size bound and are not known to be connected."""
    within_bounds = (col("size") <= other["reach"]) & (other["size"] <= col("reach"))
    return within_bounds & _may_differ(col("component"), other["component"])


def _generate_pivot_candidates(
    members: DataFrame, threshold: Fraction, num_pivots: int
) -> DataFrame:
    """Pair the sets that share a prefix shingle with up to ``num_pivots`` pivots, the sets most likely to match.

    With more than one pivot, only hot shingles that may span several components are considered.
    """
    bucket = pmod(xxhash64("set_id"), lit(num_pivots)).alias("seat")
    bucketed = members.groupBy("group", *_GROUP_KEY, bucket).agg(
        F.min("set_id").alias("head"), count("*").alias("sets")
    )
    postings = _build_postings(bucketed, threshold)
    if num_pivots > 1:
        stats = postings.groupBy("shingle").agg(
            F.sum("sets").alias("sets"), _may_span_components().alias("is_contested")
        )
        hot_shingles = stats.where(
            col("is_contested") & (col("sets") > 4 * num_pivots)
        ).select("shingle")
        postings = postings.join(broadcast_if_small(hot_shingles, "crowds"), "shingle")
    pivot = struct(
        (col("size") - col("reach")).alias("slack"),
        "head",
        "size",
        "reach",
        "component",
    )
    shingle_pivots = (
        postings.groupBy("shingle", "seat")
        .agg(F.min(pivot).alias("leader"))
        .groupBy("shingle")
        .agg(collect_list("leader").alias("leaders"))
    )
    pivot_ids = explode(F.filter("leaders", _is_candidate_pair)["head"]).alias(
        "right_set"
    )
    group_pivots = (
        join_aggregate(postings, shingle_pivots, ["shingle"])
        .select("group", pivot_ids)
        .distinct()
    )
    pairs = join_aggregate(members, group_pivots, ["group"]).select(
        col("set_id").alias("left_set"), "right_set"
    )
    return pairs.where("left_set <> right_set")


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets that pass the filters, except those known to be in the same ``component``."""
    groups = members.select("group", *_GROUP_KEY).distinct()
    pairs = _find_group_pairs(
        materialize(_build_postings(groups, threshold), "postings")
    )
    for side in ("left", "right"):
        side_members = members.select(
            col("group").alias(f"{side}_group"), col("set_id").alias(side)
        )
        pairs = pairs.join(side_members, f"{side}_group")
    id_cols = least("left", "right").alias("left_set"), greatest("left", "right").alias(
        "right_set"
    )
    return broadcast_if_small(
        pairs.select(*id_cols).where("left_set <> right_set").distinct(),
        "pairs",
        _BYTES_PER_PAIR,
    )


def _find_group_pairs(postings: DataFrame) -> DataFrame:
    """Return the pairs of groups that share a prefix shingle and satisfy each other's size bound.

    The smaller group of such a pair must satisfy its own bound, so only those postings are indexed.
    Filters run against the distinct index keys (``cell``), of which an entire component has only a few.
    Postings of hot shingles are salted across several tasks to reduce skew.
    """
    index_key = struct("shingle", "component", "size", "reach").alias("cell")
    index = postings.where(col("size") <= col("reach")).select(
        index_key, col("group").alias("right_group")
    )
    salt_counts = (
        postings.groupBy("shingle")
        .agg(
            F.ceil(count("*") / POSTINGS_PER_SALT).alias("salts"),
            _may_span_components().alias("is_contested"),
        )
        .where("is_contested")
    )
    salt_counts = materialize(salt_counts.drop("is_contested"), "contested")
    probes = postings.join(salt_counts, "shingle").withColumn(
        "salt", pmod("group", "salts")
    )
    salted_keys = (
        index.select("cell", "cell.shingle")
        .distinct()
        .join(salt_counts, "shingle")
        .select(
            "shingle", "cell", explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        )
    )
    hits = (
        probes.join(salted_keys, ["shingle", "salt"])
        .where(_is_candidate_pair(col("cell")))
        .where("cell.size <= size")
    )
    return (
        hits.select("cell", col("group").alias("left_group"))
        .join(index, "cell")
        .drop("cell")
        .distinct()
    )


def _may_span_components() -> Column:
    """Return an aggregate expression that is true if the postings may belong to more than one component."""
    return _may_differ(F.min("component"), F.max("component"))


def _may_differ(left: Column, right: Column) -> Column:
    return coalesce(left != right, lit(True))


def _verified(
    pairs: DataFrame,
    ordered: DataFrame,
    threshold: Fraction,
    few_on_the_right: bool = False,
) -> DataFrame:
    """Return the candidate pairs whose Jaccard similarity meets the threshold.

    With ``few_on_the_right``, the right-side pivots are broadcast if small, to avoid shuffling a set once per pair.
    """
    payload = struct("first_id", "size", "shared")
    left_sets = ordered.select(col("set_id").alias("left_set"), payload.alias("left"))
    right_sets = left_sets.toDF("right_set", "right").join(
        pairs.select("right_set").distinct(), "right_set"
    )
    if few_on_the_right:
        right_sets = broadcast_if_small(
            right_sets, "leaders", 96 + 8 * size("right.shared")
        )
    pairs = pairs.join(left_sets, "left_set").join(right_sets, "right_set")
    # Wrap the intersection in explode so it is computed once and not re-evaluated in the join condition.
    overlaps = pairs.select(
        least("left.first_id", "right.first_id").alias("left_id"),
        greatest("left.first_id", "right.first_id").alias("right_id"),
        (col("left.size") + col("right.size")).alias("sizes"),
        explode(
            array(size(array_intersect("left.shared", "right.shared")).cast("bigint"))
        ).alias("common"),
    )
    union_size = col("sizes") - col("common")
    matches = overlaps.where(
        col("common") * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "left_id", "right_id", (col("common") / union_size).alias("jaccard")
    )


def _compute_components(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Merge ``edges`` into ``parents``, mapping each non-root ``node`` to its component's smallest id (``parent``).

    Each task first contracts about ``LINKS_PER_TASK`` edges locally, so the global pass needs few iterations.
    """
    edges, metrics = materialize_with_metrics(
        parents.union(edges.drop("jaccard")), "links", count=count("*")
    )
    num_partitions = max(ceil(metrics["count"] / LINKS_PER_TASK), 1)
    contracted = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node bigint, parent bigint"
    )
    return (
        materialize(contracted, "stars")
        if num_partitions == 1
        else connected_components(contracted)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )
