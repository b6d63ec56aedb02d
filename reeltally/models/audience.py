"""Forecast next week's audience for titles that stay on an area's chart."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    try_sum,
    when,
)

from reeltally.sources.scratch import checkpoint, materialize

_CASE_COLUMNS = ["area_id", "week_start", "title", "audience", "next_audience"]
_SEGMENT_COLUMNS = ["trend", "crowding"]
# Holdover ratios are binned on a log scale, so each bin is about 0.5% wide at any magnitude.
_BINS_PER_DOUBLING = 128
# Weight of the global holdover prior in each segment, as an equivalent number of cases.
_PRIOR_CASES = 20


def build_forecast_cases(weekly: DataFrame) -> DataFrame:
    """Return entries that have a successor one week later, with ``next_audience`` and the segment columns.

    ``trend`` bins the week-over-week change and ``crowding`` bins admissions per screen; neither uses
    future data. Each window partition has one row per week because ``weekly`` is deduplicated.
    """
    window_sql = "OVER (PARTITION BY area_id, title ORDER BY week_start)"
    with_adjacent_weeks = weekly.filter("audience IS NOT NULL").selectExpr(
        "*",
        f"IF(lag(week_start) {window_sql} = week_start - 7, lag(audience) {window_sql}, NULL) AS last_audience",
        f"IF(lead(week_start) {window_sql} = week_start + 7, lead(audience) {window_sql}, NULL) AS next_audience",
    )
    return with_adjacent_weeks.filter("next_audience IS NOT NULL").select(
        *_CASE_COLUMNS,
        _log_bin(
            "try_divide(audience, last_audience)", per_doubling=4, low=-6, high=4
        ).alias("trend"),
        _log_bin("try_divide(audience, screens)", per_doubling=1, low=3, high=10).alias(
            "crowding"
        ),
    )


def forecast_next_week(weekly: DataFrame, train_before: date) -> DataFrame:
    """Train on cases before ``train_before`` and return ``predicted_audience`` for the rest.

    The forecast is this week's audience times the segment's *holdover*: the audience-weighted median ratio of
    next week to this week, which minimises absolute error. Smaller segments are shrunk more strongly towards
    the global median. Falls back to a single global ratio if that baseline does at least as well on the
    training set. All sums are exact, so predictions are deterministic.
    """
    cases = materialize(build_forecast_cases(weekly))
    is_training = col("week_start") < train_before
    ratio_bin = expr(
        f"rint(log2(next_audience / audience) * {_BINS_PER_DOUBLING}) AS step"
    )
    # Ratios of 64-bit integers span 126 doublings, so the histogram size is bounded.
    histogram = checkpoint(
        cases.filter(is_training & (col("audience") > 0))
        .groupBy(*_SEGMENT_COLUMNS, ratio_bin)
        .agg(*_exact_audience_sums(), count("*").alias("cases"))
    )
    global_stats = _compute_median_holdovers(histogram).first()
    global_holdover = global_stats.hold if global_stats else 1.0
    smoothed_holdover = global_holdover + (col("hold") - global_holdover) * col(
        "cases"
    ) / (col("cases") + _PRIOR_CASES)
    cases = cases.join(
        broadcast(_compute_median_holdovers(histogram, *_SEGMENT_COLUMNS)),
        _SEGMENT_COLUMNS,
        "left",
    )
    segment_prediction = greatest("audience", lit(0)) * coalesce(
        smoothed_holdover, lit(global_holdover)
    )

    total_audience, total_next_audience = (
        cases.filter(is_training).agg(*_exact_audience_sums()).first()
    )
    baseline_prediction = greatest(
        col("audience")
        * float(total_next_audience / total_audience if total_audience else 1),
        lit(0.0),
    )
    segment_error, baseline_error = (
        cases.filter(is_training)
        .agg(_total_error(segment_prediction), _total_error(baseline_prediction))
        .first()
    )
    prediction = (
        segment_prediction if segment_error < baseline_error else baseline_prediction
    )
    return cases.filter(~is_training).select(
        *_CASE_COLUMNS, prediction.alias("predicted_audience")
    )


def _exact_audience_sums() -> list[Column]:
    return [
        F.sum(col(name).cast("decimal(38)")).alias(name)
        for name in ("audience", "next_audience")
    ]


def _compute_median_holdovers(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's count (``cases``) and the holdover ratio (``hold``) of its audience-weighted median bin."""
    bins = histogram.groupBy(*group_cols, "step").agg(
        *_exact_audience_sums(), F.sum("cases").alias("cases")
    )
    window = Window.partitionBy(*group_cols)
    is_upper_half = F.sum("audience").over(window.orderBy("step")) * 2 >= F.sum(
        "audience"
    ).over(window)
    holdover = expr("greatest(double(next_audience) / double(audience), 0) AS hold")
    flagged_bins = bins.withColumn(
        "upper", when(is_upper_half, struct("step", holdover))
    )
    return flagged_bins.groupBy(*group_cols).agg(
        F.min("upper")["hold"].alias("hold"), F.sum("cases").alias("cases")
    )


def _total_error(prediction: Column) -> Column:
    """Sum absolute errors as three-place decimals so the total is order-independent. Return infinity on overflow."""
    error = F.abs(prediction - col("next_audience")).try_cast("decimal(38, 3)")
    return coalesce(
        when(count(error) == count("*"), try_sum(error)).cast("double"),
        lit(float("inf")),
    )


def _log_bin(ratio: str, per_doubling: int, low: int, high: int) -> Column:
    """Return a ratio's log-scale bin, clamped to ``[low, high]``. Null or non-positive ratios get bin ``high + 1``."""
    bin_sql = f"int(rint(log2({ratio}) * {per_doubling}))"
    return expr(
        f"IF({ratio} > 0, least(greatest({bin_sql}, {low}), {high}), {high + 1})"
    )
