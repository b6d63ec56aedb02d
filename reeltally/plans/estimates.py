"""Jobs that compute low-cost approximate statistics for the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import sketches
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.totals import SUM_COLUMNS
from reeltally.sources import inputs


def approx_quarter_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of films, titles and bookings per quarter, with overall counts under period 0."""
    return sketches.estimate_distinct_counts(inputs.chart_entries(spark, data_dir))


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of weekly audience, sales and screens in each quarter."""
    return sketches.estimate_quantiles(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)),
        SUM_COLUMNS,
        percents,
    )


def approx_leading_titles(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent titles (heavy hitters) in each quarter without counting every title."""
    return sketches.find_frequent_titles(inputs.chart_entries(spark, data_dir), share)
