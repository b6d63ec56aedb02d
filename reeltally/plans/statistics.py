"""Regression and correlation jobs for screens, sales and audience. All fits regress screens on sales."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import bootstrap, regression
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.genres import attach_distinct_genres
from reeltally.operators.ranking import audience_order, top_k_per_group
from reeltally.operators.robust_fit import fit_least_absolute_deviations
from reeltally.operators.totals import SUM_COLUMNS, sum_measures
from reeltally.sources import inputs


def sales_screens_report(
    spark: SparkSession, data_dir: str, k: int = 30, totals_dir: str | None = None
) -> DataFrame:
    """Return the scatter plot points, marker sizes and fitted values for each quarter's top ``k`` titles."""
    return regression.sales_screens_report(
        inputs.stored_totals(spark, data_dir, totals_dir), k
    )


def sales_screens_fit(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Compute each quarter's regression line and correlation over its top ``k`` titles by audience."""
    return regression.linear_fit(
        regression.select_top_k_sample(inputs.stored_totals(spark, data_dir), k),
        ["period"],
    )


def fit_confidence_band(
    spark: SparkSession, data_dir: str, k: int = 30, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute the bootstrap confidence band for the regression over each quarter's top ``k`` titles by audience."""
    return bootstrap.fit_confidence_band(
        inputs.stored_totals(spark, data_dir), k, level, seed=seed
    )


def area_sales_screens_fit(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Fit a regression line per area and quarter, over the top ``k`` titles by audience in the weekly feed."""
    group_cols = ["area_id", "period"]
    totals_df = sum_measures(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)),
        *group_cols,
        "title"
    )
    return regression.linear_fit(
        top_k_per_group(totals_df, group_cols, audience_order("title"), k), group_cols
    )


def genre_sales_screens_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line per quarter and genre, over all titles."""
    points_df = attach_distinct_genres(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )
    return regression.linear_fit(points_df, ["period", "genre"])


def robust_sales_screens_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations line per quarter over all titles, to reduce the influence of outliers."""
    return fit_least_absolute_deviations(inputs.stored_totals(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of audience, sales and screens per quarter, over all weekly entries."""
    return regression.compute_correlations(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)),
        ["period"],
        SUM_COLUMNS,
    )


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of sales and screens per quarter, using ranks so that hits don't dominate."""
    points_df = inputs.stored_totals(spark, data_dir).select(
        "period", "title", "sales", "screens"
    )
    return regression.compute_rank_correlation(points_df, ["period"])


def screen_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find titles with far more or fewer screens than their quarter's regression line predicts from their sales."""
    points_df = inputs.stored_totals(spark, data_dir).select(
        "period", "title", "sales", "screens"
    )
    return regression.find_residual_outliers(
        points_df, ["period"], factor
    ).withColumnRenamed("fitted", "fitted_screens")
