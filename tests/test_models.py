"""Validate models and iterative algorithms against brute-force results or holdout accuracy."""

import random
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest

from lowtide.operators import similarity
from lowtide.operators.clustering import with_clusters
from lowtide.operators.components import connected_components
from lowtide.operators.outliers import with_clipping_round
from lowtide.plans.fundamentals.margins import margin_outliers
from lowtide.plans.models.correlation import correlated_pairs
from lowtide.plans.models.pullbacks import rebound_model, stock_segments
from lowtide.plans.models.sectors import sector_classifier
from tests.builders import make_daily_bars, write_landing_tables, make_stock
from tests.comparison import run_sql_definition


def compute_expected_outliers(values: dict) -> dict:
    remaining = dict(values)
    removal_rounds = dict.fromkeys(values)
    for iteration in range(1, len(values)):
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outliers = [
            key for key, value in remaining.items() if abs(value - mean) > 3 * stddev
        ]
        if not outliers:
            break
        for key in outliers:
            removal_rounds[key] = iteration
            del remaining[key]
    return removal_rounds


@pytest.mark.parametrize("source", ["awkward", "sf0.1"])
def test_margin_outliers_match_brute_force(spark, data_named, source):
    data_dir = data_named(source)
    annual_rows = [
        row
        for row in run_sql_definition("stored_margins", data_dir)
        if row["period_type"] == "annual"
    ]
    valid_rows = [
        row for row in annual_rows if row["margin"] is not None and row["revenue"] > 0
    ]
    expected = {}
    for sector in {row["sector"] for row in valid_rows}:
        expected |= compute_expected_outliers(
            {row["id"]: row["margin"] for row in valid_rows if row["sector"] == sector}
        )
    assert (
        dict(
            margin_outliers(spark, data_dir).select("id", "removed_in_round").collect()
        )
        == expected
    )


@pytest.mark.parametrize("bin_density", [2, 4096])
def test_sigma_clipping_is_exact_for_any_bin_density(spark, bin_density):
    rng = random.Random(1)
    groups = {
        "tailed": [rng.gauss(0, 1) / rng.random() ** 0.5 for _ in range(300)] + [1e20],
        "on the limit": [0.0] * 17 + [1.0, -1.0],
        "equal but one": [0.1] * 30 + [5.0],
        "alone": [3.0],
    }
    rows = [
        (group, n, value)
        for group, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "team string, n int, value double")
    actual = with_clipping_round(df, "value", "team", bin_density=bin_density).collect()
    for group, values in groups.items():
        removal_rounds = {
            row.n: row.removed_in_round for row in actual if row.team == group
        }
        assert removal_rounds == compute_expected_outliers(dict(enumerate(values)))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (-5, -4),
        (-4, -5),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (-4, -5),
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in [*range(1001, 1500), 2000]),
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def compute_expected_pairs(data_dir: str) -> dict:
    bars = pd.DataFrame(run_sql_definition("finite_bars", data_dir)).sort_values(
        "price_date"
    )
    valid_bars = bars[bars.price_close > 0]
    returns = valid_bars.assign(
        value=valid_bars.groupby("ticker").price_close.pct_change()
    )
    wide_returns = returns.pivot(
        index="price_date", columns="ticker", values="value"
    ).reindex(bars.price_date.unique())
    corr_matrix = wide_returns.loc[:, wide_returns.count() >= 60].fillna(0).corr()
    return {
        (a, b): value
        for (a, b), value in corr_matrix.stack().items()
        if a < b and value >= 0.9
    }


def test_correlated_pairs_have_no_false_positives_and_high_recall(spark, samples):
    data_dir = str(samples / "sf0.1")
    expected = compute_expected_pairs(data_dir)
    actual = {
        row[:2]: row.correlation for row in correlated_pairs(spark, data_dir).collect()
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.97 * len(expected) > 0


def test_many_perfectly_correlated_series_yield_each_pair_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "_SERIES_PER_TILE", 4)
    rng = random.Random(8)
    base_closes = [100 + rng.gauss(0, 3) for _ in range(90)]
    series = {f"COPY{n}": [close * (n + 1) for close in base_closes] for n in range(20)}
    series |= {
        "FLAT": [5.0] * 90,
        "FLAT2": [6.0] * 90,
        "SHORT": base_closes[30:],
        "GAPPY": [*base_closes[:40], 0, *base_closes[41:]],
    }
    data_dir = write_landing_tables(
        tmp_path,
        price_bars=[
            bar
            for ticker, closes in series.items()
            for bar in make_daily_bars(ticker, closes)
        ],
    )
    assert sorted(
        row[:2] for row in correlated_pairs(spark, data_dir).collect()
    ) == sorted(compute_expected_pairs(data_dir))


def test_sector_classifier_meets_holdout_accuracy_threshold(
    spark, samples, store, stored
):
    predictions = sector_classifier(spark, str(samples / "sf0.1"), stored).collect()
    labelled = [row for row in predictions if row.known_sector is not None]
    num_correct = sum(row.predicted_sector == row.known_sector for row in labelled)
    assert num_correct >= 0.8 * len(labelled)
    assert store.snapshot().manifest.counts == {
        "stocks_held_out": len(labelled),
        "guessed_right": num_correct,
    }
    assert {row.predicted_sector for row in predictions} <= {
        row.known_sector for row in labelled
    }


def test_sector_classifier_has_no_label_leakage(spark, tmp_path):
    training_stocks = [
        make_stock(n, f"T{n}", None, *pair)
        for n, pair in enumerate([("Loans", "Banking"), ("Ore", "Mining")] * 3)
    ]
    edge_cases = [
        make_stock(20, "MUTE", None, "?!", "Uncategorized"),
        make_stock(21, "NONE", None, "  ", "Fuel"),
    ]
    for n, known_sector in enumerate(["Mining", "Rare", None]):
        data_dir = write_landing_tables(
            tmp_path / str(n),
            stocks_master=[
                *training_stocks,
                *edge_cases,
                make_stock(9, "OWN", None, "loans, élan, élan", known_sector),
            ],
        )
        predictions = dict(
            sector_classifier(spark, data_dir)
            .select("stock_id", "predicted_sector")
            .collect()
        )
        assert predictions[9] == "Banking"
        assert predictions[20] is not None and 21 not in predictions


@pytest.mark.parametrize("source", ["awkward", "sf0.01"])
def test_stock_segment_clustering_converges(spark, data_named, source):
    segments_pdf = stock_segments(spark, data_named(source)).toPandas()
    points = segments_pdf[["strength", "high_ratio"]].to_numpy()
    assigned_centroids = segments_pdf[
        ["centre_strength", "centre_high_ratio"]
    ].to_numpy()
    cluster_means = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    np.testing.assert_allclose(
        assigned_centroids, cluster_means[segments_pdf.segment], atol=1e-9
    )
    min_distances = np.linalg.norm(points[:, None] - cluster_means, axis=2).min(axis=1)
    assert (
        np.linalg.norm(points - assigned_centroids, axis=1) <= min_distances + 0.004
    ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 40])
def test_clustering_dense_points_is_partition_independent_with_no_empty_clusters(
    spark, distinct
):
    rows = [(n, 0.51 + n % distinct / 10_000, 0.51) for n in range(80)]
    points_df = spark.createDataFrame(rows, "n int, x double, y double")
    single_partition_rows, multi_partition_rows = (
        sorted(
            with_clusters(
                points_df.repartition(num_partitions), ["x", "y"], 5
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert {row.cluster for row in single_partition_rows} == set(
        range(min(distinct, 5))
    )


@pytest.mark.parametrize(
    "closes",
    [
        list(range(10, 70)),
        [*range(10, 45), *[44] * 25],
        [*range(10, 45), *range(44, 19, -1)],
    ],
    ids=["one outcome", "constant features", "two outcomes"],
)
def test_rebound_model_returns_all_cases_for_degenerate_fit(spark, tmp_path, closes):
    bars = make_daily_bars("AAA", closes, end=date(2025, 7, 2))
    predictions = rebound_model(
        spark,
        write_landing_tables(
            tmp_path, stocks_master=[make_stock(1, "AAA")], price_bars=bars
        ),
    ).collect()
    assert len(predictions) == 2
    assert all(
        row.probability is None or 0 <= row.probability <= 1 for row in predictions
    )
