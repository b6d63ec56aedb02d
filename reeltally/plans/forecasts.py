"""Jobs that train a model on historical data and apply it to later periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.models.audience import forecast_next_week
from reeltally.models.screens import predict_latest_period
from reeltally.models.weekly_sales import evaluate_walk_forward
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.sources import inputs


def weekly_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly sales on audience and screens, with walk-forward validation by quarter."""
    return evaluate_walk_forward(
        select_first_arrivals(inputs.chart_entries(spark, data_dir))
    )


def screens_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a title's screens from audience, sales and genres, and score the latest quarter."""
    return predict_latest_period(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )


def next_week_audience_forecast(
    spark: SparkSession, data_dir: str, train_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Forecast next week's audience for each title that stays on an area's chart."""
    return forecast_next_week(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)), train_before
    )
