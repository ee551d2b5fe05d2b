"""Find highly correlated pairs of series using locality-sensitive hashing (LSH).

The correlation of two series is their cosine similarity after centring, and a random hyperplane
separates two vectors with probability proportional to their angle (Charikar, 2002). Series whose
SimHash signatures match on a whole band become candidate pairs. A longer fingerprint filters out
accidental collisions, and the exact correlation is computed for the remaining pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize

_FINGERPRINT_WORDS = 8
_WORD_BITS = 62
_SERIES_PER_TILE = 256

# Series are densified and projected in chunks of about this many elements, regardless of batch size.
_MAX_ELEMENTS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` hash codes of ``bits`` bits each, and the maximum fingerprint Hamming distance."""

    bits: int
    bands: int
    max_differing_bits: int

    @classmethod
    def choose(
        cls, series: int, threshold: float, miss_probability: float
    ) -> "Banding":
        """Choose enough bits per band to keep buckets sparse, and enough bands to detect a pair at the threshold."""
        bit_mismatch_prob = math.acos(threshold) / math.pi
        bits = min(max(series.bit_length() + 2, 8), _WORD_BITS)
        bands = math.ceil(
            math.log(miss_probability) / math.log1p(-((1 - bit_mismatch_prob) ** bits))
        )
        expected_distance = _FINGERPRINT_WORDS * _WORD_BITS * bit_mismatch_prob
        return cls(
            bits,
            bands,
            math.ceil(
                expected_distance
                + 5 * math.sqrt(expected_distance * (1 - bit_mismatch_prob))
            ),
        )


def find_correlated_pairs(
    sparse_series: DataFrame,
    length: int,
    series: int,
    threshold: float,
    miss_probability: float = 0.001,
) -> DataFrame:
    """Return (name_a, name_b, correlation) for pairs with a Pearson correlation of at least ``threshold`` (< 1).

    ``sparse_series`` has about ``series`` rows, each a ``name`` and a sparse vector of ``values`` at the
    indices ``places`` (0 to ``length - 1``); all other elements are 0. There are no false positives, and
    each true pair is missed with probability at most ``miss_probability``.
    """
    banding = Banding.choose(series, threshold, miss_probability)
    hashed_df = materialize(
        _hash_series(sparse_series, length, banding), "hashed-series"
    )

    def select_vectors(side: str) -> DataFrame:
        return hashed_df.select(
            col("name").alias(f"name_{side}"), col("vector").alias(f"vector_{side}")
        )

    products = zip_with("vector_a", "vector_b", lambda a, b: a * b)
    cosine_similarity = least(
        aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(1.0)
    )
    return (
        _find_candidate_pairs(hashed_df, banding)
        .join(select_vectors("a"), "name_a")
        .join(select_vectors("b"), "name_b")
        .select("name_a", "name_b", cosine_similarity.alias("correlation"))
        .where(col("correlation") >= threshold)
    )


def _hash_series(sparse_series: DataFrame, length: int, banding: Banding) -> DataFrame:
    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(0)
        band_planes = rng.standard_normal((length, banding.bands, banding.bits))
        fingerprint_planes = rng.standard_normal(
            (length, _FINGERPRINT_WORDS, _WORD_BITS)
        )
        chunk_size = max(
            _MAX_ELEMENTS_PER_CHUNK // (length + banding.bands * banding.bits), 1
        )
        for chunk in (
            batch.iloc[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            dense = np.zeros((len(chunk), length))
            for row, indices, values in zip(dense, chunk["places"], chunk["values"]):
                row[indices] = values
            valid_mask = np.isfinite(dense).all(axis=1) & (
                dense.min(axis=1) < dense.max(axis=1)
            )
            if not valid_mask.any():
                continue
            unit_vectors = _center_and_normalize(dense[valid_mask])
            yield pd.DataFrame(
                {
                    "name": chunk["name"][valid_mask],
                    "vector": list(unit_vectors),
                    "codes": list(
                        _compute_simhash_signatures(unit_vectors, band_planes)
                    ),
                    "fingerprint": list(
                        _compute_simhash_signatures(unit_vectors, fingerprint_planes)
                    ),
                }
            )

    schema = "name string, vector array<double>, codes array<bigint>, fingerprint array<bigint>"
    return sparse_series.mapInPandas(hash_batches, schema)


def _center_and_normalize(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    centred = scaled - scaled.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _compute_simhash_signatures(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return one integer per vector and group of hyperplanes, packing the sign bits of the projections."""
    return (np.tensordot(vectors, planes, axes=1) > 0) @ (
        1 << np.arange(planes.shape[-1])
    )


def _find_candidate_pairs(hashed_df: DataFrame, banding: Banding) -> DataFrame:
    bucket_key = ["band", "code"]
    entries_df = hashed_df.select(
        "name", "fingerprint", posexplode("codes").alias(*bucket_key)
    )
    # Split large buckets into a grid of tiles to spread the self-join across tasks and avoid skew.
    collision_buckets_df = (
        entries_df.groupBy(*bucket_key)
        .count()
        .where(col("count") > 1)
        .select(*bucket_key, ceil(col("count") / _SERIES_PER_TILE).alias("tiles"))
    )
    tiled_df = join_aggregate(entries_df, collision_buckets_df, bucket_key)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tiled_df.select(
            *bucket_key,
            pmod(xxhash64("name"), "tiles").alias(f"tile_{side}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_side}"),
            col("name").alias(f"name_{side}"),
            col("fingerprint").alias(f"fingerprint_{side}"),
        )

    fingerprint_a = col("fingerprint_a")
    fingerprint_b = col("fingerprint_b")
    hamming_distance = sum(
        bit_count(fingerprint_a[word].bitwiseXOR(fingerprint_b[word]))
        for word in range(_FINGERPRINT_WORDS)
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), [*bucket_key, "tile_a", "tile_b"])
        .where(
            (col("name_a") < col("name_b"))
            & (hamming_distance <= banding.max_differing_bits)
        )
        .select("name_a", "name_b")
        .distinct()
    )
