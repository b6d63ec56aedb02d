"""Finalised weekly totals and their corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from reeltally.functions.dates import GRACE_DAYS, SUNDAY_OFFSET_DAYS, is_late
from reeltally.functions.numbers import totals_of
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.combine import union_by_name
from reeltally.operators.totals import SUM_COLUMNS, sum_measures
from reeltally.stores.ledger import (
    RunPartitionedTable,
    create_weekly_ledger,
    collect_distinct_weeks,
)
from reeltally.stores.runs import RunLog

_PUBLISHED_SCHEMA = "week_start DATE, title STRING, is_correction BOOLEAN, audience BIGINT, sales BIGINT, screens BIGINT, areas BIGINT"
# Longer date ranges select ledger partitions with a partition filter instead of a glob that lists every day.
_MAX_NAMED_DAYS = 92


class ClosedWeekStore:
    """Weekly totals per title over on-time first arrivals, appended to ``<root>/closed_weeks`` on each run.

    A week closes when a chart arrives for a week that started after its grace period ended. In fetch order, no
    on-time entry can arrive after that. If one does, because of out-of-order file reads or clock skew, it is
    published as a delta row with ``is_correction`` set, to be summed with the week's other rows.

    An entry that arrives before its week starts does not close any week, but is counted once its own week closes.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = GRACE_DAYS):
        self.log = RunLog(spark, f"{root}/runs")
        self.weekly = create_weekly_ledger(spark, f"{root}/weekly")
        self._published = RunPartitionedTable(
            spark, f"{root}/closed_weeks", _PUBLISHED_SCHEMA
        )
        self._grace_days = grace_days

    def load(self, entries: DataFrame) -> None:
        """Ingest entries and publish the weeks that they close or correct, in a single run."""
        run_id = self.log.next_run()
        watermark_delay_days = SUNDAY_OFFSET_DAYS + self._grace_days
        on_time_df = entries.filter(~is_late(self._grace_days))
        inserted_df = self.weekly.admit(
            select_first_arrivals(on_time_df), run_id, on_time_df
        )

        # Dates are represented as ordinals. Weeks that start before the watermark are closed.
        prev_watermark = self.log.notes().get("open_from", date.min.toordinal())
        started_weeks = collect_distinct_weeks(
            inserted_df.filter("week_start <= to_date(fetched_at)")
        )
        watermark = max(
            [
                prev_watermark,
                *(week.toordinal() - watermark_delay_days for week in started_weeks),
            ]
        )
        week_ordinal = unix_date("week_start") + date(1970, 1, 1).toordinal()
        if watermark - prev_watermark <= _MAX_NAMED_DAYS:
            pending_df = self.weekly.weeks(
                list(map(date.fromordinal, range(prev_watermark, watermark))), run_id
            )
        else:
            pending_df = self.weekly.before(run_id).filter(
                week_ordinal.between(prev_watermark, watermark - 1)
            )

        closed_df = union_by_name(
            [pending_df, inserted_df.filter(week_ordinal < watermark)]
        ).withColumn("is_correction", week_ordinal < prev_watermark)
        totals_df = sum_measures(closed_df, "week_start", "title", "is_correction")
        self._published.record(totals_df.withColumnRenamed("entries", "areas"), run_id)
        self.log.mark_finished(run_id, {"open_from": watermark})

    def publications(self) -> DataFrame:
        """Return the rows published by finished runs, including the ``run`` column."""
        return self._published.before(self.log.next_run())

    def read(self) -> DataFrame:
        """Return one row per closed week and title with corrections applied, independent of batch boundaries."""
        return (
            self.publications()
            .groupBy("week_start", "title")
            .agg(*totals_of(*SUM_COLUMNS, "areas"))
        )
