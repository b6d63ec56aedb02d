"""Streaming job for finalised weekly totals. Batches must land in ``batch_seq`` order."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.dates import GRACE_DAYS
from reeltally.sources.landing import LandingFolder
from reeltally.sources.schemas import CHART_ENTRIES
from reeltally.stores.weeks import ClosedWeekStore
from reeltally.streaming.runner import load_each_batch


def stream_closed_weeks(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Append each title's totals across all areas to ``<out_dir>/closed_weeks`` once the week has closed.

    Only on-time entries are counted, and none are dropped: one that is processed after its week has closed is
    appended as a correction. Returns the closed weeks with corrections applied.
    """
    store = ClosedWeekStore(spark, out_dir, grace_days)
    load_each_batch(landing.stream(spark, CHART_ENTRIES), store.load, out_dir, every)
    return store.read()
