"""Quarterly aggregation of weekly chart entries.

A totals row sums audience, sales and screens (i.e. screen-weeks), takes the film attributes from the
first entry, and takes the cumulative audience from the last entry. Entries are ordered by week and then
by arrival. Each row stores the sort keys of both entries, so totals can be merged in any order, and an
initial load, an upsert and a late backfill all use the same aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.dates import format_period
from reeltally.functions.numbers import totals_of
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.sources.schemas import STORED_TOTALS, column_names, empty_dataframe
from reeltally.sources.scratch import try_broadcast

SUM_COLUMNS = ["audience", "sales", "screens"]
TOTALS_COLUMNS = column_names(STORED_TOTALS)
MERGEABLE_TOTALS_SCHEMA = (
    f"{STORED_TOTALS}, entries BIGINT, "
    "first_week DATE, first_batch BIGINT, first_pos INT, last_batch BIGINT, last_pos INT"
)
DISPLAY_NAMES = {
    "title": "film_title",
    "open_date": "release_date",
    "audience": "admissions",
}

_ATTRIBUTE_COLUMN_BY_KEY = {"title": "item_id", "item_id": "title"}
_MAX_BROADCAST_TITLES = 500_000


def compute_period_totals(entries: DataFrame, key: str = "title") -> DataFrame:
    """Deduplicate raw entries and aggregate them by period and ``key`` (``title`` or ``item_id``)."""
    return combine_totals(entries_to_totals(select_first_arrivals(entries, key)), key)


def merge_totals(
    totals: DataFrame,
    weekly_entries: DataFrame,
    also_sum: Sequence[str] = (),
    single_pass: bool = False,
) -> DataFrame:
    """Upsert weekly entries that have not been counted yet: insert new titles and add to existing ones.

    If the entries have few enough titles to broadcast their key hashes, only the matching stored rows are
    re-aggregated, and the rest pass through without a sort or a shuffle. This scans both inputs twice.
    ``single_pass`` re-aggregates all rows instead, which is cheaper when the entries outnumber the stored rows.
    """
    new_totals = entries_to_totals(weekly_entries).selectExpr(totals.columns)
    key_hash = xxhash64("period", "title")
    hashes = weekly_entries.select(key_hash.alias("touched")).distinct()
    broadcast_hashes = (
        None if single_pass else try_broadcast(hashes, _MAX_BROADCAST_TITLES)
    )
    if broadcast_hashes is None:
        return combine_totals(totals.unionByName(new_totals), also_sum=also_sum)
    matched, unmatched = (
        totals.join(broadcast_hashes, key_hash == col("touched"), how)
        for how in ("left_semi", "left_anti")
    )
    return combine_totals(
        matched.unionByName(new_totals), also_sum=also_sum
    ).unionByName(unmatched)


def entries_to_totals(weekly_entries: DataFrame) -> DataFrame:
    """Convert each weekly entry to a mergeable totals row with an entry count of 1."""
    order_columns = {"week": "week_start", "batch": "batch_seq", "pos": "entry_pos"}
    first_last_exprs = [
        f"{column} AS {prefix}_{suffix}"
        for prefix in ("first", "last")
        for suffix, column in order_columns.items()
    ]
    return weekly_entries.selectExpr("*", "1 AS entries", *first_last_exprs)


def to_mergeable_totals(stored_totals: DataFrame) -> DataFrame:
    """Convert totals that have no arrival metadata to the mergeable schema.

    Nulls sort first, so these rows always keep their film attributes in a merge. They keep their
    cumulative audience only when merged with entries from before their ``last_week``.
    """
    empty_totals = empty_dataframe(stored_totals.sparkSession, MERGEABLE_TOTALS_SCHEMA)
    return empty_totals.unionByName(stored_totals, allowMissingColumns=True).fillna(
        {"entries": 0}
    )


def combine_totals(
    totals: DataFrame, key: str = "title", also_sum: Sequence[str] = ()
) -> DataFrame:
    """Aggregate mergeable totals to one row per period and ``key``."""
    sum_columns = [*SUM_COLUMNS, "entries", *also_sum]
    aggregated = totals.groupBy(key, "period").agg(
        first_seen_attributes_agg(key),
        latest_cumulative_audience_agg(),
        *totals_of(*sum_columns),
    )
    flattened = aggregated.selectExpr("period", key, "first.*", "last.*", *sum_columns)
    return flattened.selectExpr(*column_names(MERGEABLE_TOTALS_SCHEMA), *also_sum)


def first_seen_attributes_agg(key: str) -> Column:
    """Return an aggregate expression for a film's first-seen attributes, including nulls."""
    return expr(
        f"min(struct(first_week, first_batch, first_pos, {_ATTRIBUTE_COLUMN_BY_KEY[key]}, open_date)) AS first"
    )


def latest_cumulative_audience_agg() -> Column:
    """Return an aggregate expression for the latest cumulative audience, which may not be the maximum."""
    return expr("max(struct(last_week, last_batch, last_pos, audience_cum)) AS last")


def select_report_columns(totals: DataFrame) -> DataFrame:
    """Select the columns of the totals report and apply their display names."""
    period_label = format_period(col("period")).alias("period_label")
    return totals.select(
        "period", "title", period_label, "open_date", "audience"
    ).withColumnsRenamed(DISPLAY_NAMES)


def with_merge_action(totals: DataFrame) -> DataFrame:
    """Label each row as ``inserted``, ``updated`` or ``unchanged`` relative to the seed totals."""
    action = when(isnotnull("first_week"), "inserted").when(
        col("entries") > 0, "updated"
    )
    return totals.select(*TOTALS_COLUMNS, action.otherwise("unchanged").alias("action"))


def sum_measures(weekly_entries: DataFrame, *group_columns: str) -> DataFrame:
    """Sum audience, sales and screens per group, and add the row count as ``entries``."""
    return weekly_entries.groupBy(*group_columns).agg(
        *totals_of(*SUM_COLUMNS), count("*").alias("entries")
    )


def compute_running_totals(weekly_entries: DataFrame) -> DataFrame:
    """Compute quarter-to-date totals per title and week. Areas are summed first, so a window has one row per week."""
    running_window = Window.partitionBy("title", "period").orderBy("week_start")
    return sum_measures(weekly_entries, "title", "period", "week_start").select(
        "title",
        "week_start",
        "period",
        col("audience").alias("week_audience"),
        *(F.sum(name).over(running_window).alias(name) for name in SUM_COLUMNS),
    )


def get_first_item_ids(entries: DataFrame) -> DataFrame:
    """Return the first-seen ``item_id`` per title and period, as stored in totals. Redeliveries do not affect it."""
    first_item_id = min_by("item_id", struct("week_start", "batch_seq", "entry_pos"))
    return entries.groupBy("title", "period").agg(first_item_id.alias("item_id"))
