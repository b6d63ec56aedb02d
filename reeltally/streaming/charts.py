"""Streaming jobs for the weekly chart feed.

Jobs that deduplicate by first arrival require batches to land in ``batch_seq`` order.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.dates import GRACE_DAYS
from reeltally.operators.arrivals import ARRIVAL_ORDER, CHART_ENTRY_KEY
from reeltally.operators.totals import SUM_COLUMNS, TOTALS_COLUMNS
from reeltally.sources.landing import LandingFolder
from reeltally.sources.schemas import CHART_ENTRIES, CHART_PAYLOADS
from reeltally.stores.feed import OnTimeEntryStore, ResponseStore
from reeltally.stores.totals import BackfilledTotalsStore, LeaderboardStore, TotalsStore
from reeltally.streaming.runner import load_each_batch


def stream_chart_ingest(
    spark: SparkSession, landing: LandingFolder, out_dir: str, every: str | None = None
) -> DataFrame:
    """Validate incoming chart responses, appending valid entries and quarantining the rest.

    Returns one summary row per response with its validation outcome.
    """
    store = ResponseStore(spark, out_dir)
    load_each_batch(landing.stream(spark, CHART_PAYLOADS), store.load, out_dir, every)
    return store.summary()


def stream_drop_repeats(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Append entries deduplicated by area, week and title, dropping late arrivals."""
    store = OnTimeEntryStore(spark, out_dir, grace_days)
    load_each_batch(landing.stream(spark, CHART_ENTRIES), store.load, out_dir, every)
    return store.read().select(*CHART_ENTRY_KEY, *ARRIVAL_ORDER, *SUM_COLUMNS)


def stream_quarter_totals(
    spark: SparkSession, landing: LandingFolder, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update the quarterly totals as chart entries arrive. Late entries are always included."""
    store = TotalsStore(spark, out_dir)
    load_each_batch(landing.stream(spark, CHART_ENTRIES), store.load, out_dir, every)
    return store.read().select(TOTALS_COLUMNS)


def stream_on_time_totals(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Update the totals with on-time entries and store late entries for a backfill."""
    store = BackfilledTotalsStore(spark, out_dir, grace_days)
    load_each_batch(landing.stream(spark, CHART_ENTRIES), store.load, out_dir, every)
    return store.audience_by_route()


def backfill_late_weeks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the late entries stored by the on-time stream into its totals. That stream must be stopped first.

    The backfill is idempotent.
    """
    store = BackfilledTotalsStore(spark, out_dir)
    store.backfill()
    return store.audience_by_route()


def stream_leaderboard(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    every: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Update the quarterly totals and publish each quarter's top ``k`` titles after every micro-batch."""
    store = LeaderboardStore(spark, out_dir, k)
    load_each_batch(landing.stream(spark, CHART_ENTRIES), store.load, out_dir, every)
    return store.leaderboard()
