"""Date helpers for chart data: weeks, quarters, request days and late arrivals.

A *period* is a quarter encoded as ``year * 10 + quarter``, so 20192 is April to June 2019.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    floor,
    last_day,
    weekday,
)

THURSDAY_OFFSET_DAYS = 3
SUNDAY_OFFSET_DAYS = 6
GRACE_DAYS = 14


def period_of_date(date_expr: str) -> Column:
    """Return the period containing a date, given as a column name or SQL expression."""
    return expr(f"year({date_expr}) * 10 + quarter({date_expr})")


def period_of_week(week_start: str = "week_start") -> Column:
    """Return the period containing the week's Thursday, and thus most of its days. Weeks are never split."""
    return period_of_date(f"date_add({week_start}, {THURSDAY_OFFSET_DAYS})")


def get_week_start_bounds(period: int) -> tuple[date, date]:
    """Return the inclusive ``week_start`` bounds of a period, suitable for predicate pushdown."""
    year, quarter = divmod(period, 10)
    if not 1 <= quarter <= 4:
        raise ValueError(
            f"{period} is not a period: expected year * 10 + quarter, as in 20192"
        )
    quarter_start = date(year, 3 * quarter - 2, 1)
    next_quarter_start = date(year + quarter // 4, 3 * quarter % 12 + 1, 1)
    return quarter_start - timedelta(
        THURSDAY_OFFSET_DAYS
    ), next_quarter_start - timedelta(THURSDAY_OFFSET_DAYS + 1)


def format_period(period: Column) -> Column:
    """Format a period for display, e.g. ``2019 Q2``."""
    return concat_ws(" Q", floor(period / 10), period % 10)


def date_key(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, the format the chart service expects in requests."""
    return date_format(date_col, "yyyyMMdd")


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the date's month."""
    return dayofmonth(last_day(date_col))


def week_start_of(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def is_request_day(date_col: Column | str, step: int = 7) -> Column:
    """Return whether charts are requested for a date: every ``step`` days from the 1st, excluding month end."""
    day_of_month = dayofmonth(date_col)
    return ((day_of_month - 1) % step == 0) & (day_of_month < days_in_month(date_col))


def arrival_delay_days() -> Column:
    """Return the number of days from the end of an entry's week (Sunday) to its ``fetched_at`` date."""
    return expr(f"datediff(to_date(fetched_at), week_start) - {SUNDAY_OFFSET_DAYS}")


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Return whether an entry arrived more than ``grace_days`` after the end of its week."""
    return arrival_delay_days() > grace_days
