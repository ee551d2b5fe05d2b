"""Models built on two technical features: ``strength`` (RSI divided by 100) and ``high_ratio``."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, isnotnull, lead, lit, nanvl

from lowtide.functions.signals import high_ratio
from lowtide.operators.clustering import with_clusters
from lowtide.operators.series import STOCK_DAILY_SERIES
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

FEATURES = ("strength", "high_ratio")


def _with_features(prices_df: DataFrame) -> DataFrame:
    """Add the feature columns, keeping only rows where both are defined."""
    valid_df = prices_df.where(
        isnotnull("rsi") & (col("price_close") > 0) & (col("week_52_high") > 0)
    )
    return valid_df.withColumns(
        {"strength": col("rsi").cast("double") / 100, "high_ratio": high_ratio()}
    )


def stock_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster stocks by RSI and pullback on the price date, as a data-driven alternative to fixed bands."""
    features_df = _with_features(Market(spark, data_dir, settings).day_prices())
    points_df = materialize(features_df.select("stock_id", *FEATURES), "points")
    centroid_cols = (
        col("centre")[i].alias(f"centre_{name}") for i, name in enumerate(FEATURES)
    )
    return with_clusters(points_df, FEATURES, num_segments).select(
        *points_df.columns, col("cluster").alias("segment"), *centroid_cols
    )


def rebound_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, horizon: int = 20
) -> DataFrame:
    """Fit and apply a logistic regression predicting whether a non-penny stock closes higher ``horizon`` bars later.

    Training uses only samples whose outcome was known before the holdout date, and only rows on or
    after that date are scored. ``probability`` is null unless the training set contains both classes.
    """
    prices_df = Market(spark, data_dir, settings).price_series()
    outcome_cols = {
        "rebounded": lead("price_close", horizon).over(STOCK_DAILY_SERIES.forward)
        > col("price_close"),
        "outcome_date": lead("price_date", horizon).over(STOCK_DAILY_SERIES.forward),
    }
    samples_df = _with_features(prices_df.withColumns(outcome_cols)).where(
        col("price_close") > settings.min_price
    )
    is_training_row = isnotnull("rebounded") & (
        col("outcome_date") < settings.holdout_date
    )
    samples_df, class_counts = materialize_with_metrics(
        samples_df.select("stock_id", "price_date", *outcome_cols, *FEATURES),
        "cases",
        rebounds=count_if(is_training_row & col("rebounded")),
        others=count_if(is_training_row & ~col("rebounded")),
    )
    probability = (
        _fit_logistic_model(samples_df.where(is_training_row))
        if all(class_counts.values())
        else lit(None)
    )
    holdout_df = samples_df.where(col("price_date") >= settings.holdout_date)
    return holdout_df.select(
        "stock_id",
        "price_date",
        "rebounded",
        probability.cast("double").alias("probability"),
    )


def _fit_logistic_model(training_df: DataFrame) -> Column:
    labelled_df = training_df.withColumn("label", col("rebounded").cast("double"))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family="binomial", link="logit").fit(
        assembled_df
    )
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    log.info("Rebound model: intercept %.4f, weights %s", model.intercept, weights)
    log_odds = model.intercept + sum(
        weight * col(name) for name, weight in weights.items()
    )
    return nanvl(1 / (1 + exp(-log_odds)), lit(None))
