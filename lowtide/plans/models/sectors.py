"""Sector prediction for stocks with a missing sector."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nullif

from lowtide.functions.text import DEFAULT_SECTOR, is_blank, sector_or_default
from lowtide.operators.naive_bayes import predict_leave_one_out
from lowtide.plans.market import Market
from lowtide.settings import DEFAULTS, Settings
from lowtide.tables import Table

log = logging.getLogger(__name__)

PREDICTED_SECTORS = Table("predicted_sectors")


def sector_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a sector classifier on company descriptions and publish a prediction for every stock that has one.

    Predictions are leave-one-out, so the accuracy on known sectors, which is logged and stored
    with the table, is an out-of-sample estimate.
    """
    market = Market(spark, data_dir, settings)
    known_sector = nullif(sector_or_default(), lit(DEFAULT_SECTOR))
    stocks_df = (
        market.master()
        .where(~is_blank("ticker_description"))
        .withColumn("known_sector", known_sector)
    )
    predictions_df = predict_leave_one_out(
        stocks_df, "stock_id", "ticker_description", "known_sector"
    )
    output_df = stocks_df.join(predictions_df, "stock_id", "left").select(
        "stock_id", "known_sector", col("prediction").alias("predicted_sector")
    )
    with market.change() as txn:
        published_df = txn.replace(PREDICTED_SECTORS, output_df).rows
        is_correct = col("known_sector") == col("predicted_sector")
        held_out_count, correct_count = published_df.agg(
            count("known_sector"), count_if(is_correct)
        ).first()
        txn.report(stocks_held_out=held_out_count, guessed_right=correct_count)
    if held_out_count:
        log.info(
            "Accuracy on %d held-out stocks: %.1f%%",
            held_out_count,
            100 * correct_count / held_out_count,
        )
    return published_df
