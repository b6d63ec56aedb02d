"""Least-squares regression and correlation. Zero-variance groups return null instead of raising an error."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    when,
)

from reeltally.functions.numbers import rescale, has_multiple_values
from reeltally.operators.ranking import with_row_number, top_k_per_period
from reeltally.operators.skew import skew_aware_join
from reeltally.sources.scratch import broadcast_if_small

# Minimum and maximum marker sizes for the scatter plot.
MARKER_SIZE_RANGE = (40.0, 400.0)


def slope(x: str, y: str) -> Column:
    """Return an aggregate expression for the least-squares slope of ``y`` on ``x``."""
    return when(has_multiple_values(x), regr_slope(y, x))


def intercept(x: str, y: str) -> Column:
    """Return an aggregate expression for the least-squares intercept of ``y`` on ``x``."""
    return when(has_multiple_values(x), regr_intercept(y, x))


def pearson(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns.

    Avoids the built-in ``corr``, which raises on a constant column.
    """
    correlation = expr(
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    )
    return when(has_multiple_values(x) & has_multiple_values(y), correlation)


def linear_fit(
    points: DataFrame, group_cols: Sequence[str], x: str = "sales", y: str = "screens"
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per group, also returning the row count ``n`` and correlation ``r``."""
    return points.groupBy(*group_cols).agg(
        count("*").alias("n"),
        slope(x, y).alias("slope"),
        intercept(x, y).alias("intercept"),
        pearson(x, y).alias("r"),
    )


def compute_correlations(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute pairwise correlations ``r_<a>_<b>`` per group, over the ``n`` rows with no null measures."""
    corr_exprs = [
        pearson(a, b).alias(f"r_{a}_{b}") for a, b in combinations(measures, 2)
    ]
    return (
        df.dropna(subset=list(measures))
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), *corr_exprs)
    )


def select_top_k_sample(totals: DataFrame, k: int = 30) -> DataFrame:
    """Return sales and screens for each quarter's top ``k`` rows by audience."""
    return top_k_per_period(totals, k).select("period", "pos", "sales", "screens")


def sales_screens_report(totals: DataFrame, k: int = 30) -> DataFrame:
    """Extend ``select_top_k_sample`` with globally scaled marker sizes and per-quarter fitted values.

    The windows process at most ``k`` rows per quarter.
    """
    global_window = Window.partitionBy()
    period_window = Window.partitionBy("period")
    sales, screens = col("sales"), col("screens")
    marker_size = rescale(
        screens,
        F.min(screens).over(global_window),
        F.max(screens).over(global_window),
        *MARKER_SIZE_RANGE,
    )
    has_sales_variance = F.min(sales).over(period_window) < F.max(sales).over(
        period_window
    )
    slope_term = regr_slope(screens, sales).over(period_window) * (
        sales - avg(sales).over(period_window)
    )
    fitted = when(has_sales_variance, avg(screens).over(period_window) + slope_term)
    points = select_top_k_sample(totals, k)
    return points.withColumn("fitted_screens", fitted).select(
        *points.columns, marker_size.alias("marker_size"), "fitted_screens"
    )


def compute_rank_correlation(
    points: DataFrame, group_cols: Sequence[str], x: str = "sales", y: str = "screens"
) -> DataFrame:
    """Compute the row count ``n`` and Spearman's ``rho`` per group, using average ranks for ties."""
    ranked = points.select(*group_cols, x, y)
    # The last sort key is only a salt, which spreads a very frequent value across partitions.
    salted_values = points.withColumn("spread", F.hash(*points.columns)).unpivot(
        [*group_cols, "spread"], [x, y], "axis", "value"
    )
    positions = with_row_number(
        salted_values, ["value", "spread"], [*group_cols, "axis"]
    )
    for axis in (x, y):
        value_groups = positions.filter(col("axis") == axis).groupBy(
            *group_cols, col("value").alias(axis)
        )
        ranked = skew_aware_join(
            ranked,
            value_groups.agg(avg("pos").alias(f"{axis}_rank")),
            [*group_cols, axis],
        )
    return ranked.groupBy(*group_cols).agg(
        count("*").alias("n"), pearson(f"{x}_rank", f"{y}_rank").alias("rho")
    )


def find_residual_outliers(
    points: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    x: str = "sales",
    y: str = "screens",
) -> DataFrame:
    """Return the points whose absolute residual exceeds ``threshold`` times their group's RMSE.

    Adds the predicted value as ``fitted`` and the signed residual divided by the RMSE as ``score``. If all
    points are collinear, the residuals are only rounding error, so that case is detected with exact
    integer arithmetic.
    """
    fits = points.groupBy(*group_cols).agg(
        slope(x, y).alias("_slope"),
        expr(f"struct(avg({x}) AS x, avg({y}) AS y) AS _mean"),
        expr(f"struct(min({x}) AS x, min_by({y}, {x}) AS y) AS _left"),
        expr(f"struct(max({x}) AS x, max_by({y}, {x}) AS y) AS _right"),
    )
    fitted = points.join(
        broadcast_if_small(fits.filter("_slope IS NOT NULL")), list(group_cols)
    ).selectExpr("*", f"_mean.y + _slope * ({x} - _mean.x) AS fitted")
    is_collinear = f"{_exact_cross_product_sql('_right.x', y)} <=> {_exact_cross_product_sql(x, '_right.y')}"
    group_rmse = fitted.groupBy(*group_cols).agg(
        expr(
            f"IF(every({is_collinear}), NULL, sqrt(avg(pow({y} - fitted, 2)))) AS _spread"
        )
    )
    scored = fitted.join(broadcast_if_small(group_rmse), list(group_cols)).select(
        *points.columns, "fitted", expr(f"try_divide({y} - fitted, _spread) AS score")
    )
    return scored.filter(F.abs("score") > threshold)


def _exact_cross_product_sql(x: str, y: str) -> str:
    """Return SQL for one cross-product term: ``dx * dy`` from the group's leftmost point to ``(x, y)``."""
    return f"try_multiply(CAST({x} AS DECIMAL(20)) - _left.x, CAST({y} AS DECIMAL(20)) - _left.y)"
