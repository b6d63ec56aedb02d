"""Reconciliation and data quality checks for feed loads."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from reeltally.functions.dates import period_of_week
from reeltally.functions.numbers import sum_or_zero, has_multiple_values
from reeltally.operators.arrivals import (
    ARRIVAL_ORDER,
    CHART_ENTRY_KEY,
    select_first_arrivals,
    filter_valid_entries,
)
from reeltally.operators.skew import skew_aware_join
from reeltally.operators.totals import SUM_COLUMNS
from reeltally.sources.scratch import materialize

NO_PERIOD = 0


def reconcile_load(entries: DataFrame) -> DataFrame:
    """Reconcile row counts per period: ``delivered = copies + unusable + kept + redelivered``."""
    is_valid = isnotnull("week_start") & isnotnull("title")
    period = coalesce(period_of_week(), lit(NO_PERIOD))
    entry_counts = entries.groupBy(
        *ARRIVAL_ORDER, "audience", period.alias("period"), is_valid.alias("usable")
    ).count()
    delivered_stats = entry_counts.groupBy("period").agg(
        F.sum("count").alias("delivered"),
        F.sum(col("count") - 1).alias("copies"),
        count_if(~col("usable")).alias("unusable"),
        count_if("usable").alias("usable"),
        sum_or_zero("IF(usable, audience, 0)").alias("usable_audience"),
    )
    first_arrival_stats = (
        select_first_arrivals(entries)
        .groupBy("period")
        .agg(count("*").alias("kept"), sum_or_zero("audience").alias("kept_audience"))
    )
    return (
        delivered_stats.join(first_arrival_stats, "period", "left")
        .fillna(0)
        .select(
            "period",
            "delivered",
            "copies",
            "unusable",
            "kept",
            (col("usable") - col("kept")).alias("redelivered"),
            "kept_audience",
            (col("usable_audience") - col("kept_audience")).alias(
                "redelivered_audience"
            ),
        )
    )


def find_redelivery_conflicts(entries: DataFrame) -> DataFrame:
    """Find (area, week, title) keys that were delivered with conflicting metric values.

    A cheap aggregation finds the conflicting keys first, so exact distinct counts run only on their entries.
    """
    valid_entries = filter_valid_entries(entries, "title").select(
        *CHART_ENTRY_KEY, *ARRIVAL_ORDER, *SUM_COLUMNS
    )
    has_conflict = reduce(
        or_,
        (
            has_multiple_values(name) | has_multiple_values(f"{name} IS NULL")
            for name in SUM_COLUMNS
        ),
    )
    conflicting_keys = (
        valid_entries.groupBy(*CHART_ENTRY_KEY)
        .agg(has_conflict.alias("differs"))
        .filter("differs")
    )
    delivery = struct(*ARRIVAL_ORDER, "audience")
    versions = (
        valid_entries.join(
            materialize(conflicting_keys.select(CHART_ENTRY_KEY)),
            CHART_ENTRY_KEY,
            "left_semi",
        )
        .distinct()
        .groupBy(*CHART_ENTRY_KEY, *SUM_COLUMNS)
        .agg(
            count("*").alias("entries"),
            F.min(delivery).alias("first"),
            F.max(delivery).alias("last"),
        )
    )
    first_delivery = F.min("first")
    last_delivery = F.max("last")
    return versions.groupBy(*CHART_ENTRY_KEY).agg(
        F.sum("entries").alias("entries"),
        count("*").alias("versions"),
        first_delivery["batch_seq"].alias("first_batch"),
        first_delivery["audience"].alias("first_audience"),
        last_delivery["batch_seq"].alias("last_batch"),
        last_delivery["audience"].alias("last_audience"),
    )


def find_ambiguous_titles(entries: DataFrame) -> DataFrame:
    """Find titles that map to multiple film IDs within a period, and list those IDs in sorted order."""
    title_ids = (
        filter_valid_entries(entries, "title", "item_id")
        .select("period", "title", "item_id")
        .distinct()
    )
    return (
        title_ids.groupBy("period", "title")
        .agg(
            count("*").alias("films"),
            sort_array(collect_list("item_id")).alias("item_ids"),
        )
        .filter(col("films") > 1)
    )


def find_title_variants(totals: DataFrame) -> DataFrame:
    """Find stored rows whose title differs from another in the same period only by case or surrounding spaces.

    Adds the normalised ``folded_title``, the number of ``spellings`` and their ``combined_audience``.
    """
    normalised = totals.selectExpr(
        "period", "title", "item_id", "audience", "lower(trim(title)) AS folded_title"
    )
    title_groups = normalised.groupBy("period", "folded_title").agg(
        count("*").alias("spellings"),
        sum_or_zero("audience").alias("combined_audience"),
    )
    variants = skew_aware_join(
        normalised, title_groups.filter("spellings > 1"), ["period", "folded_title"]
    )
    return variants.select(*normalised.columns, "spellings", "combined_audience")


def find_rejected_details(responses: DataFrame) -> DataFrame:
    """Return distinct rejected rows from ``parse_detail_responses``; ``covered`` is true if the film has a valid one."""
    covered_films = (
        responses.filter("reason IS NULL")
        .select("item_id")
        .distinct()
        .withColumn("covered", lit(True))
    )
    rejected = (
        responses.filter("reason IS NOT NULL")
        .select("fetch_seq", "item_id", "reason", "body")
        .distinct()
    )
    return skew_aware_join(rejected, covered_films, ["item_id"], "left").select(
        "fetch_seq", "item_id", "reason", isnotnull("covered").alias("covered"), "body"
    )
