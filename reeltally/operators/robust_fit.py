"""Least absolute deviations (LAD) regression for groups of any size, with a guaranteed tolerance.

Each iteration bins a group's points into cells in Spark, by residual from the current line and by x offset,
then fits a line to the cell centroids. No cell straddles the current line, so the cells give its error
exactly. For any other line, aggregation can only reduce the error, so the best fit to the cells is a lower
bound on the optimal error. A group has converged when its current error is within tolerance of that bound.

The approach follows Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven
optimality in machine learning" (2016).
"""

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, isnotnull, isnull, lit

from reeltally.operators import regression
from reeltally.session import register_pickle_by_value
from reeltally.sources.scratch import broadcast_if_small

register_pickle_by_value(__name__)

MAX_ITERATIONS = 50

_NEGLIGIBLE_ERROR = 1e-7
_CELLS_PER_OCTAVE = 2
_SEARCH_STEPS = 50
_STEP_SCHEMA = "period INT, error DOUBLE, floor DOUBLE, tilt DOUBLE, lift DOUBLE"


def fit_least_absolute_deviations(
    df: DataFrame, x: str = "sales", y: str = "screens", tolerance: float = 0.005
) -> DataFrame:
    """Fit a LAD line per period, returning ``n``, ``slope``, ``intercept`` and ``mean_abs_error``.

    The error is within a relative ``tolerance`` of the optimum. If ``x`` is constant, all results except
    ``n`` are null.
    """
    points = df.select("period", col(x).alias("x"), col(y).alias("y"))
    state = broadcast_if_small(
        points.groupBy("period").agg(
            count("*").alias("n"),
            avg("x").alias("centre"),
            regression.slope("x", "y").alias("slope"),
            regression.intercept("x", "y").alias("intercept"),
            array()
            .cast("array<struct<slope: double, intercept: double>>")
            .alias("tried"),
            lit(None).cast("double").alias("mean_abs_error"),
        )
    )
    is_active = isnotnull("slope") & isnull("mean_abs_error")
    for _ in range(MAX_ITERATIONS):
        active_fits = state.where(is_active)
        if active_fits.isEmpty():
            return state.select("period", "n", "slope", "intercept", "mean_abs_error")
        steps = (
            _aggregate_into_cells(points.join(active_fits, "period"))
            .groupBy("period")
            .applyInPandas(_fit_cells, _STEP_SCHEMA)
        )
        state = broadcast_if_small(
            _apply_fit_step(steps.join(active_fits, "period"), tolerance).union(
                state.where(~is_active)
            )
        )
    raise RuntimeError(
        f"The fit did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} passes"
    )


def _aggregate_into_cells(points: DataFrame) -> DataFrame:
    """Aggregate points into log-scale cells, whose count is bounded by the 64-bit value range, not the row count.

    Cells are also split by every previously tried line, so the search cannot revisit one.
    """
    residuals = points.selectExpr(
        "period",
        "x - centre AS offset",
        "y - intercept - slope * x AS residual",
        "transform(tried, line -> y - line.intercept - line.slope * x > 0) AS sides",
    )
    cells = residuals.groupBy(
        "period", *_log_bin("offset"), *_log_bin("residual"), "sides"
    ).agg(
        count("*").alias("weight"),
        avg("offset").alias("offset"),
        avg("residual").alias("residual"),
    )
    return cells.select("period", "weight", "offset", "residual")


def _log_bin(column: str) -> list[Column]:
    magnitude = (
        f"floor({_CELLS_PER_OCTAVE} * log2(abs({column}) + {_NEGLIGIBLE_ERROR}))"
    )
    return [expr(f"{column} > 0"), expr(magnitude)]


def _apply_fit_step(fits_with_steps: DataFrame, tolerance: float) -> DataFrame:
    """Record the final error for converged periods, and update the slope and intercept of the rest."""
    rounding_error = (
        f"{4 * sys.float_info.epsilon} * (abs(intercept) + abs(slope * centre))"
    )
    needs_update = (
        f"error > floor * {1 + tolerance} + {_NEGLIGIBLE_ERROR} + {rounding_error}"
    )
    return fits_with_steps.selectExpr("*", f"{needs_update} AS moves").selectExpr(
        "period",
        "n",
        "centre",
        "IF(moves, slope + tilt, slope) AS slope",
        "IF(moves, intercept + lift - tilt * centre, intercept) AS intercept",
        "IF(moves, array_append(tried, struct(slope, intercept)), tried) AS tried",
        "IF(moves, NULL, error) AS mean_abs_error",
    )


def _fit_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Find the optimal correction ``lift + tilt * offset`` for one period's cells.

    For a given slope change (``tilt``), the optimal intercept change (``lift``) is the weighted median. The
    remaining error is convex in the slope change, so it is minimized by ternary search.
    """
    cells = cells.sort_values(["offset", "residual"])
    offset, residual, weight = (
        cells[name].to_numpy() for name in ("offset", "residual", "weight")
    )

    def deviation_and_median(values: np.ndarray) -> tuple[float, float]:
        order = np.argsort(values)
        median = values[
            order[np.searchsorted(weight[order].cumsum(), weight.sum() / 2)]
        ]
        return np.average(np.abs(values - median), weights=weight), median

    error = np.average(np.abs(residual), weights=weight)
    offset_deviation, _ = deviation_and_median(offset)
    # Bound the search: a larger slope change would add more error than it could remove.
    high = 2 * error / offset_deviation if offset_deviation else 0.0
    low = -high
    for _ in range(_SEARCH_STEPS):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        if (
            deviation_and_median(residual - left * offset)[0]
            < deviation_and_median(residual - right * offset)[0]
        ):
            high = right
        else:
            low = left
    error_lower_bound, intercept_delta = deviation_and_median(residual - low * offset)
    return (
        cells[["period"]]
        .head(1)
        .assign(error=error, floor=error_lower_bound, tilt=low, lift=intercept_delta)
    )
