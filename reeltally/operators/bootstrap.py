"""Bootstrap confidence bands for each quarter's regression of screens on sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from reeltally.operators.regression import intercept, slope, select_top_k_sample

# Resample 0 is the original sample rather than a random draw, so it yields the fitted line itself.
_ORIGINAL_SAMPLE_ID = 0
_PERIOD_RANGE_COLUMNS = ["period", "least", "greatest"]


def fit_confidence_band(
    totals: DataFrame,
    k: int = 30,
    level: float = 0.95,
    resamples: int = 1000,
    grid: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Fit a line and percentile band to each quarter's top ``k``, evaluated at ``grid`` evenly spaced sales values.

    Draws are hashes of the seed, period, resample and draw number, so the band is deterministic regardless
    of partitioning or task retries. Resamples with constant sales are ignored. All array sizes are bounded
    by ``k`` or ``resamples``.
    """
    if not 0 < level < 1 or resamples < 1 or grid < 2:
        raise ValueError(
            "The band needs a level between 0 and 1, a resample and two grid points"
        )
    samples = (
        select_top_k_sample(totals, k)
        .groupBy("period")
        .agg(
            expr("sort_array(collect_list(struct(pos, sales, screens))) AS points"),
            F.min("sales").alias("least"),
            F.max("sales").alias("greatest"),
        )
    )
    draws = _draw_resamples(samples.filter("least < greatest"), resamples, seed)
    coefficients = struct(
        slope("sales", "screens").alias("slope"),
        intercept("sales", "screens").alias("intercept"),
    )
    fits = (
        draws.groupBy(*_PERIOD_RANGE_COLUMNS, "resample")
        .agg(coefficients.alias("line"))
        .filter("line.slope IS NOT NULL")
    )
    fits_by_period = fits.groupBy(*_PERIOD_RANGE_COLUMNS).agg(
        expr(
            f"any_value(line) FILTER (WHERE resample = {_ORIGINAL_SAMPLE_ID}) AS original"
        ),
        expr(
            f"collect_list(line) FILTER (WHERE resample <> {_ORIGINAL_SAMPLE_ID}) AS lines"
        ),
    )
    grid_predictions = (
        fits_by_period.selectExpr("*", f"explode(sequence(1, {grid:d})) AS grid_pos")
        .selectExpr(
            "*",
            f"least + (double(greatest) - least) * (grid_pos - 1) / {grid - 1} AS sales",
        )
        .selectExpr(
            "*",
            "sort_array(transform(lines, line -> line.intercept + line.slope * sales)) AS heights",
        )
    )
    return grid_predictions.selectExpr(
        "period",
        "grid_pos",
        "sales",
        "original.intercept + original.slope * sales AS fitted",
        f"{_percentile_sql('heights', (1 - level) / 2)} AS band_low",
        f"{_percentile_sql('heights', (1 + level) / 2)} AS band_high",
    )


def _draw_resamples(samples: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Draw resamples with replacement, each the same size as the original sample."""
    random_index_sql = (
        f"int(pmod(xxhash64({seed:d}, period, resample, draw), size(points)))"
    )
    return (
        samples.selectExpr(
            "*", f"explode(sequence({_ORIGINAL_SAMPLE_ID}, {resamples:d})) AS resample"
        )
        .selectExpr("*", "explode(sequence(0, size(points) - 1)) AS draw")
        .selectExpr(
            "*",
            f"points[IF(resample = {_ORIGINAL_SAMPLE_ID}, draw, {random_index_sql})] AS point",
        )
        .selectExpr(*_PERIOD_RANGE_COLUMNS, "resample", "point.sales", "point.screens")
    )


def _percentile_sql(sorted_array: str, quantile: float) -> str:
    """Return SQL for a percentile of a sorted array, interpolating linearly between the two nearest elements."""
    position = f"(size({sorted_array}) - 1) * {quantile}D"
    lower = f"get({sorted_array}, int(floor({position})))"
    upper = f"get({sorted_array}, int(ceil({position})))"
    return f"{lower} + ({upper} - {lower}) * mod({position}, 1)"
