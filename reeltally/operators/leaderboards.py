"""Leaderboards built from quarterly totals, and quarter-over-quarter rank comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    min_by,
    struct,
    when,
)

from reeltally.functions.numbers import format_thousands, totals_of
from reeltally.operators.combine import align_by_position, union_distinct_totals
from reeltally.operators.ranking import (
    SortOrder,
    audience_order,
    chart_order,
    with_row_number,
    top_k_overall,
    top_k_per_group,
    top_k_per_period,
)
from reeltally.sources.scratch import broadcast_if_small, materialize


def pooled_ranking_order() -> SortOrder:
    """Return the sort order for pooled quarterly results. It produces no ties."""
    return audience_order("title", asc_nulls_last("open_date"))


def period_leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return each quarter's top ``k`` by audience with release dates, breaking ties by code, then title."""
    return _format_report(
        top_k_per_period(totals, k), "period", "pos", "title", "open_date"
    )


def title_leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return each quarter's top ``k`` by audience for title-only totals, breaking ties by title."""
    return _format_report(
        top_k_per_group(totals, ["period"], audience_order("title"), k),
        "period",
        "pos",
        "title",
    )


def pooled_leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` single-quarter results. A title can appear once for each quarter it ran in.

    Results are distinct within a quarter, so only each quarter's top ``k`` need to be pooled.
    """
    candidates = union_distinct_totals(
        top_k_per_group(totals, ["period"], pooled_ranking_order(), k)
    )
    return _format_report(
        top_k_overall(candidates, pooled_ranking_order(), k),
        "pos",
        "title",
        "open_date",
    )


def summed_leaderboard(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by total audience, each with the release date from its first quarter."""
    title_totals = totals.groupBy("title").agg(
        min_by("open_date", "period").alias("open_date"), *totals_of("audience")
    )
    return _format_report(
        top_k_overall(title_totals, audience_order("title"), k),
        "pos",
        "title",
        "open_date",
    )


def get_previous_periods(df: DataFrame) -> DataFrame:
    """Map each period except the earliest to ``previous_period``, the closest earlier period in ``df``.

    The result has at most four rows per year, so it is always small enough to broadcast.
    """
    previous_period = lag("period").over(Window.orderBy("period"))
    return broadcast(
        df.select("period")
        .distinct()
        .withColumn("previous_period", previous_period)
        .dropna()
    )


def align_with_previous_period(totals: DataFrame) -> DataFrame:
    """Join each quarter's full ranking to the previous quarter's ranking by position."""
    ranked = with_row_number(
        totals.select("period", "title", "item_id", "audience"),
        chart_order(),
        ["period"],
    )
    current = ranked.drop("item_id")
    previous = current.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("period", "title", "audience")}
    )
    period_pairs = get_previous_periods(totals)
    return align_by_position(
        current.join(period_pairs, "period"),
        previous.join(period_pairs, "previous_period"),
        ["period", "previous_period"],
    ).select(
        "period",
        "pos",
        "previous_period",
        "title",
        "audience",
        "previous_title",
        "previous_audience",
    )


def compute_rank_changes(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return each quarter's top ``k`` with their previous-quarter position and audience, even outside the top ``k``.

    A title's position is the number of rows ranked at or above it, so the few positions needed are counted
    in a scan, without sorting or shuffling the table. This costs ``k`` comparisons per row; to track
    thousands of titles, join the full ranking from ``with_row_number`` instead.
    """
    top_k = top_k_per_period(totals, k).select("period", "pos", "title", "audience")
    top_k = broadcast_if_small(
        top_k.join(get_previous_periods(totals), "period", "left")
    )
    # Bitwise NOT reverses the audience order like negation, but cannot overflow.
    sort_key = struct(bitwise_not("audience").alias("behind"), "item_id", "title")
    previous = totals.select(
        col("period").alias("previous_period"),
        "title",
        "audience",
        sort_key.alias("own"),
    )
    tracked_titles = previous.join(top_k, ["previous_period", "title"], "left_semi")
    previous_positions = (
        previous.select("previous_period", col("own").alias("rival"))
        .join(broadcast_if_small(tracked_titles), "previous_period")
        .filter(col("rival") <= col("own"))
        .groupBy("previous_period", "title", col("audience").alias("previous_audience"))
        .agg(count("*").alias("previous_pos"))
    )
    return top_k.join(previous_positions, ["previous_period", "title"], "left").select(
        "period", "pos", "title", "audience", "previous_pos", "previous_audience"
    )


def summarise_chart_history(weekly: DataFrame) -> DataFrame:
    """Summarise each title's weekly chart history across all quarters, one row per title.

    Titles are ranked each week by total audience across areas, with ties broken by title. A *run* is a sequence
    of a title's weeks that are exactly seven days apart. Areas are aggregated first, so each title's window
    partition has one row per week.
    """
    weekly_totals = materialize(
        weekly.groupBy("week_start", "title").agg(*totals_of("audience"))
    )
    ranked = with_row_number(weekly_totals, audience_order("title"), ["week_start"])
    title_window = Window.partitionBy("title").orderBy("week_start")
    is_consecutive = datediff(
        "week_start", lag("week_start").over(title_window)
    ).eqNullSafe(7)
    runs = ranked.withColumn("run_start", when(~is_consecutive, col("week_start")))
    runs = runs.withColumn("run_start", F.max("run_start").over(title_window))
    return runs.groupBy("title").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        count("*").alias("weeks"),
        expr("max(datediff(week_start, run_start) DIV 7 + 1) AS longest_run"),
        *totals_of("audience"),
        min_by("audience", "week_start").alias("opening_audience"),
        F.min("pos").alias("best_pos"),
        min_by("week_start", struct("pos", "week_start")).alias("best_week"),
        count_if(col("pos") <= 10).alias("top_ten_weeks"),
    )


def _format_report(ranked: DataFrame, *columns: str) -> DataFrame:
    return ranked.select(
        *columns, "audience", format_thousands("audience").alias("audience_text")
    )
