"""Deduplicate feed deliveries.

The feed contains two kinds of duplicates. A *copy* is the same row ingested twice. A *redelivery* is the same
area, week and film under a later ``batch_seq``, possibly with different values; the first arrival is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from reeltally.functions.dates import period_of_week
from reeltally.operators.ranking import top_k_per_group

ARRIVAL_ORDER = ["batch_seq", "entry_pos"]
CHART_KEY = ["area_id", "week_start"]
CHART_ENTRY_KEY = [*CHART_KEY, "title"]


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop duplicate copies of each entry, keeping all redeliveries."""
    return entries.dropDuplicates(ARRIVAL_ORDER)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate copies of each chart response, keeping all redeliveries."""
    return responses.dropDuplicates(["batch_seq"])


def assign_period(entries: DataFrame) -> DataFrame:
    """Add a ``period`` column derived from each entry's week."""
    return entries.withColumn("period", period_of_week())


def filter_valid_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Keep entries with non-null ``week_start`` and ``keys``, and add their period."""
    return assign_period(entries.filter(_all_not_null_sql("week_start", *keys)))


def select_first_arrivals(entries: DataFrame, key: str = "title") -> DataFrame:
    """Build the clean weekly table: the first entry to arrive per area, week and ``key``, with its period.

    Each task keeps only its first entry per key before the shuffle, so a reducer receives at most one row
    per key from each task, however often a week is redelivered.
    """
    valid_entries = entries.filter(_all_not_null_sql("week_start", key))
    return assign_period(
        top_k_per_group(valid_entries, [*CHART_KEY, key], ARRIVAL_ORDER, 1).drop("pos")
    )


def split_by_batch_range(deliveries: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split deliveries into ``num_splits`` ascending ``batch_seq`` ranges of roughly equal size."""
    if num_splits < 1:
        raise ValueError(f"Cannot make {num_splits} instalments")
    quantiles = [index / num_splits for index in range(1, num_splits)]
    boundaries = (
        quantiles
        and deliveries.agg(percentile_approx("batch_seq", quantiles)).first()[0]
    )
    splits = []
    for boundary in boundaries or []:
        splits.append(deliveries.filter(col("batch_seq") <= boundary))
        deliveries = deliveries.filter(col("batch_seq") > boundary)
    return [*splits, deliveries]


def _all_not_null_sql(*columns: str) -> str:
    """Build a not-null predicate on all ``columns``. Unlike ``dropna``, it is pushed down to the scan."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
