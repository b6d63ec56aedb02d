"""Request planning for the fetcher. This module does not call the chart service."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from reeltally.functions.dates import (
    SUNDAY_OFFSET_DAYS,
    date_key,
    is_request_day,
    week_start_of,
)
from reeltally.operators.combine import union_by_name
from reeltally.operators.ranking import with_row_number
from reeltally.sources.documents import HTTP_OK

DAILY_CALL_LIMIT = 3000


def request_dates(start: date, end: date, step: int = 7) -> Column:
    """Return an ascending array of the chart request dates from ``start`` to ``end``, inclusive."""
    if end < start or step < 1:
        raise ValueError(
            "The range must not end before it starts, and the step must be at least one day"
        )
    return F.filter(
        sequence(lit(start), lit(end)), lambda day: is_request_day(day, step)
    )


def filter_sampled_weeks(
    entries: DataFrame, start: date, end: date, step: int = 7
) -> DataFrame:
    """Keep entries whose week contains a request date, adding the request count and the earliest date key."""
    calendar = entries.sparkSession.range(1).select(
        explode(request_dates(start, end, step)).alias("day")
    )
    week_start = explode(sequence(date_sub("day", SUNDAY_OFFSET_DAYS), "day"))
    sampled_weeks = (
        calendar.withColumn("week_start", week_start)
        .groupBy("week_start")
        .agg(
            count("*").cast("int").alias("requests"),
            date_key(F.min("day")).alias("date_key"),
        )
    )
    in_range = entries.filter(
        col("week_start").between(start - timedelta(SUNDAY_OFFSET_DAYS), end)
    )
    # Safe to broadcast: at most one row per day in the range, regardless of feed size.
    return in_range.join(broadcast(sampled_weeks), "week_start")


def chart_request_plan(
    responses: DataFrame, entries: DataFrame, start: date, end: date
) -> DataFrame:
    """List the requests needed to cover the date range in every known area, with an ``answered`` flag.

    A request is answered if it has an HTTP 200 response or typed entries for its week. Each area is first
    aggregated to arrays of answered days and weeks, whose size is bounded by the length of the range.
    """
    day = col("request_date")
    week = col("week_start")
    answered_day = when(
        (col("status") == HTTP_OK) & day.between(start, end), day
    ).alias("day")
    answered_week = when(week.between(week_start_of(lit(start)), end), week).alias(
        "week"
    )
    coverage = union_by_name(
        [
            responses.select("area_id", answered_day),
            entries.select("area_id", answered_week),
        ]
    )
    area_coverage = (
        coverage.distinct()
        .groupBy("area_id")
        .agg(collect_list("day").alias("days"), collect_list("week").alias("weeks"))
    )
    week_start = week_start_of("request_date")
    previous_week_start = lag(week_start).over(
        Window.partitionBy("area_id").orderBy("request_date")
    )
    return area_coverage.withColumn(
        "request_date", explode(request_dates(start, end))
    ).select(
        "area_id",
        "request_date",
        date_key("request_date").alias("date_key"),
        week_start.alias("week_start"),
        previous_week_start.eqNullSafe(week_start).alias("repeats_week"),
        (
            array_contains("days", col("request_date"))
            | array_contains("weeks", week_start)
        ).alias("answered"),
    )


def find_missing_weeks(
    deliveries: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Find each area's gaps: ranges of consecutive weeks with no ``usable`` row in ``deliveries``.

    An area's expected range runs from its first to its last delivered ``week_start``, usable or not. If given,
    the weeks of ``start`` and ``end`` override these bounds. Each area is first aggregated to one row per week.
    """
    weeks = deliveries.groupBy(
        "area_id", week_start_of("week_start").alias("monday")
    ).agg(F.max("usable").alias("usable"))
    area_coverage = weeks.groupBy("area_id").agg(
        coalesce(week_start_of(lit(start).cast("date")), F.min("monday")).alias(
            "first_due"
        ),
        coalesce(week_start_of(lit(end).cast("date")), F.max("monday")).alias(
            "last_due"
        ),
        collect_list(when(col("usable"), col("monday"))).alias("charted"),
    )
    # Add a sentinel week just outside each bound, so leading and trailing gaps are detected like any other.
    padded_weeks = "array(first_due - 7, last_due + 7) || filter(charted, monday -> monday BETWEEN first_due AND last_due)"
    previous_week = lag("monday").over(Window.partitionBy("area_id").orderBy("monday"))
    week_pairs = area_coverage.selectExpr(
        "area_id", f"explode({padded_weeks}) AS monday"
    ).withColumn("before", previous_week)
    return week_pairs.filter("monday > before + 7").selectExpr(
        "area_id",
        "before + 7 AS first_week",
        "monday - 7 AS last_week",
        "datediff(monday, before) DIV 7 - 1 AS weeks",
    )


def build_detail_fetch_plan(
    totals: DataFrame,
    detail_responses: DataFrame,
    calls_per_day: int = DAILY_CALL_LIMIT,
) -> DataFrame:
    """Queue one detail request per stored film: films with no response first, then least recently fetched."""
    if calls_per_day < 1:
        raise ValueError("At least one call per day is needed")
    latest_fetches = detail_responses.groupBy("item_id").agg(
        F.max("fetch_seq").alias("last_good_seq")
    )
    films = totals.select("item_id").distinct().join(latest_fetches, "item_id", "left")
    queue = with_row_number(
        films, [asc_nulls_first("last_good_seq"), "item_id"], name="call_no"
    )
    return queue.withColumn("day_no", ceil(col("call_no") / calls_per_day))
