"""Leaderboards and full rankings by audience. Ties are broken, so positions are unique."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import leaderboards
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.combine import union_distinct_totals
from reeltally.operators.ranking import (
    audience_order,
    chart_order,
    with_row_number,
    top_k_per_group,
)
from reeltally.operators.totals import SUM_COLUMNS, sum_measures
from reeltally.sources import inputs
from reeltally.sources.charts import parse_chart_responses, good_entries
from reeltally.sources.parquet import publish
from reeltally.sources.scratch import resolve_output_dir


def quarter_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 10, totals_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` titles by audience for each stored quarter."""
    return leaderboards.period_leaderboard(
        inputs.stored_totals(spark, data_dir, totals_dir), k
    )


def pooled_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 10, totals_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` single-quarter audiences across all stored quarters."""
    return leaderboards.pooled_leaderboard(
        inputs.stored_totals(spark, data_dir, totals_dir), k
    )


def summed_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 10, totals_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` titles by total audience across all stored quarters."""
    return leaderboards.summed_leaderboard(
        inputs.stored_totals(spark, data_dir, totals_dir), k
    )


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored titles by audience within each quarter."""
    totals = inputs.stored_totals(spark, data_dir).select(
        "period", "title", "item_id", "audience"
    )
    return with_row_number(totals, chart_order(), ["period"])


def pooled_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate totals across all quarters and rank them globally by audience."""
    distinct_totals = union_distinct_totals(inputs.stored_totals(spark, data_dir))
    return with_row_number(distinct_totals, leaderboards.pooled_ranking_order()).select(
        "pos", *distinct_totals.columns
    )


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quarter's full ranking to the previous quarter's on position."""
    return leaderboards.align_with_previous_period(
        inputs.stored_totals(spark, data_dir)
    )


def leaderboard_moves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each quarter's top ``k`` titles with their rank in the previous quarter."""
    return leaderboards.compute_rank_changes(inputs.stored_totals(spark, data_dir), k)


def payloads_to_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Compute each quarter's top ``k`` titles from raw chart responses and write them to ``<out_dir>/leaderboard``."""
    weekly_entries = select_first_arrivals(
        good_entries(
            parse_chart_responses(inputs.chart_payloads(spark, data_dir, spread=True))
        )
    )
    leaderboard = leaderboards.title_leaderboard(
        sum_measures(weekly_entries, "period", "title"), k
    )
    return publish(leaderboard, f"{resolve_output_dir(spark, out_dir)}/leaderboard")


def area_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles per area and quarter, with the number of weeks each title charted there."""
    area_totals = sum_measures(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)),
        "area_id",
        "period",
        "title",
    )
    top_titles = top_k_per_group(
        area_totals, ["area_id", "period"], audience_order("title"), k
    )
    return top_titles.select(
        "area_id",
        "period",
        "pos",
        "title",
        "audience",
        top_titles["entries"].alias("weeks"),
    )


def weekly_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles per week across all areas, with the number of areas listing each title."""
    weekly_totals = sum_measures(
        select_first_arrivals(inputs.chart_entries(spark, data_dir)),
        "week_start",
        "title",
    )
    top_titles = top_k_per_group(
        weekly_totals, ["week_start"], audience_order("title"), k
    )
    return top_titles.select(
        "week_start", "pos", "title", *SUM_COLUMNS, top_titles["entries"].alias("areas")
    )


def title_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each title's weekly chart history, including opening audience, best position and weeks charted."""
    return leaderboards.summarise_chart_history(
        select_first_arrivals(inputs.chart_entries(spark, data_dir))
    )
