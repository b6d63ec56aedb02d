"""Append-only tables of data ingested from the chart feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, when

from reeltally.functions.dates import GRACE_DAYS, is_late
from reeltally.functions.numbers import sum_or_zero
from reeltally.operators.arrivals import deduplicate_responses, select_first_arrivals
from reeltally.sources.charts import (
    RESPONSE_LEVEL_POS,
    parse_chart_responses,
    get_chart_rejects,
    good_entries,
)
from reeltally.sources.schemas import CHART_ENTRIES
from reeltally.stores.ledger import DedupLedger, create_weekly_ledger
from reeltally.stores.runs import RunLog

_LINES_SCHEMA = (
    f"{CHART_ENTRIES}, week_end DATE, reason STRING, raw_text STRING, outcome STRING"
)
_IS_ENTRY = f"entry_pos <> {RESPONSE_LEVEL_POS}"


class ResponseStore:
    """Validated chart responses, stored in ``<root>/lines``.

    Each run parses its responses once and writes three partitions in a single pass:
    ``outcome=entries`` for valid typed entries, ``outcome=quarantine`` for rejects with their reason and raw
    text, and ``outcome=empty`` for accepted responses with no entries. Every response therefore produces at
    least one row, which lets later duplicates be dropped before parsing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = RunLog(spark, f"{root}/runs")
        self.lines = DedupLedger(
            spark,
            f"{root}/lines",
            _LINES_SCHEMA,
            ["outcome"],
            key=["batch_seq"],
            locator=["batch_seq"],
        )

    def load(self, responses_df: DataFrame) -> None:
        """Ingest the responses that are not already stored, in a single run."""
        run_id = self.log.next_run()
        new_df = self.lines.unseen(
            deduplicate_responses(responses_df), run_id, responses_df
        )
        outcome = (
            when(isnotnull("reason"), "quarantine")
            .when(expr(_IS_ENTRY), "entries")
            .otherwise("empty")
        )
        self.lines.record(
            parse_chart_responses(new_df).withColumn("outcome", outcome), run_id
        )
        self.log.mark_finished(run_id)

    def entries(self) -> DataFrame:
        """Return the valid entries from all finished runs."""
        return good_entries(self._finished().filter("outcome = 'entries'")).drop(
            "outcome", "run"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected responses and entries from all finished runs."""
        return get_chart_rejects(self._finished().filter("outcome = 'quarantine'"))

    def summary(self) -> DataFrame:
        """Return one row per response with its acceptance status and its valid and quarantined entry counts."""
        is_accepted = expr(f"every({_IS_ENTRY} OR outcome = 'empty')")
        return (
            self._finished()
            .groupBy("batch_seq")
            .agg(
                is_accepted.alias("accepted"),
                when(is_accepted, F.max("week_start")).alias("week_start"),
                expr("count_if(outcome = 'entries') AS good_entries"),
                expr(
                    f"count_if(outcome = 'quarantine' AND {_IS_ENTRY}) AS bad_entries"
                ),
                sum_or_zero("IF(outcome = 'entries', audience, 0)").alias("audience"),
            )
        )

    def _finished(self) -> DataFrame:
        return self.lines.before(self.log.next_run())


class OnTimeEntryStore:
    """Deduplicated weekly entries that arrived within ``grace_days``, stored in ``<root>/weekly``.

    Lateness is based on each entry's own arrival time rather than a watermark, so the result does not
    depend on batch boundaries. It also limits duplicate lookups to the last few weeks.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = GRACE_DAYS):
        self.log = RunLog(spark, f"{root}/runs")
        self.weekly = create_weekly_ledger(spark, f"{root}/weekly")
        self._is_late = is_late(grace_days)

    def load(self, entries: DataFrame) -> None:
        """Append the first on-time entry for each area, week and title, in a single run."""
        run_id = self.log.next_run()
        on_time_df = entries.filter(~self._is_late)
        self.weekly.admit(select_first_arrivals(on_time_df), run_id, on_time_df)
        self.log.mark_finished(run_id)

    def read(self) -> DataFrame:
        """Return the entries from all finished runs."""
        return self.weekly.before(self.log.next_run()).drop("run")
