"""Jobs that plan requests to the chart service and check their coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import requests
from reeltally.operators.arrivals import (
    ARRIVAL_ORDER,
    CHART_ENTRY_KEY,
    deduplicate_entries,
)
from reeltally.operators.combine import union_by_name
from reeltally.sources import inputs
from reeltally.sources.charts import parse_chart_responses, good_entries
from reeltally.sources.details import get_valid_details

SEASON_START = date(2019, 1, 1)
SEASON_END = date(2019, 9, 30)


def chart_request_plan(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """List the chart requests needed per area for a date range, and flag which have been answered."""
    responses_df = inputs.chart_payloads(spark, data_dir)
    entries_df = inputs.chart_entries(spark, data_dir)
    return requests.chart_request_plan(responses_df, entries_df, start, end)


def sampled_weeks(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
    step: int = 7,
) -> DataFrame:
    """Return the deduplicated entries for the weeks that the monthly request calendar covers in a date range."""
    sampled_df = deduplicate_entries(
        requests.filter_sampled_weeks(
            inputs.chart_entries(spark, data_dir), start, end, step
        )
    )
    return sampled_df.select(
        *ARRIVAL_ORDER, *CHART_ENTRY_KEY, "audience", "requests", "date_key"
    )


def missing_weeks(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Find the weeks to backfill: those in which neither feed has a valid entry for an area.

    Unless ``start`` or ``end`` is given, each area is checked from the first to the last week that was requested or
    delivered for it, including failed responses. Unlike the request plan, this also detects responses with
    status 200 but an unusable body.
    """
    requested_df = inputs.chart_payloads(spark, data_dir).selectExpr(
        "area_id", "request_date AS week_start"
    )
    parsed_entries_df = good_entries(
        parse_chart_responses(inputs.chart_payloads(spark, data_dir, spread=True))
    )
    entries_df = union_by_name(
        [parsed_entries_df, inputs.chart_entries(spark, data_dir)]
    )
    delivered_df = entries_df.selectExpr(
        "area_id", "week_start", "title IS NOT NULL AS usable"
    )
    return requests.find_missing_weeks(
        union_by_name([requested_df, delivered_df]), start, end
    )


def detail_fetch_plan(
    spark: SparkSession, data_dir: str, calls_per_day: int = requests.DAILY_CALL_LIMIT
) -> DataFrame:
    """Schedule film detail requests within the daily call limit: missing details first, then the stalest."""
    details_df = get_valid_details(inputs.detail_payloads(spark, data_dir, spread=True))
    return requests.build_detail_fetch_plan(
        inputs.stored_totals(spark, data_dir), details_df, calls_per_day
    )
