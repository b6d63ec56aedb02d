"""Quarterly totals, updated incrementally from the chart feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltally.functions.dates import GRACE_DAYS
from reeltally.operators.arrivals import (
    ARRIVAL_ORDER,
    assign_period,
    select_first_arrivals,
    filter_valid_entries,
)
from reeltally.operators.leaderboards import title_leaderboard
from reeltally.operators.totals import (
    MERGEABLE_TOTALS_SCHEMA,
    merge_totals,
    to_mergeable_totals,
)
from reeltally.sources.charts import (
    parse_chart_responses,
    get_chart_rejects,
    good_entries,
)
from reeltally.sources.parquet import PartitionedTable
from reeltally.sources.schemas import column_names
from reeltally.sources.scratch import materialize
from reeltally.stores.ledger import (
    WEEKLY_SCHEMA,
    InputBatch,
    DedupLedger,
    RunPartitionedTable,
    create_lateness_ledger,
    create_weeks_df,
    create_weekly_ledger,
)
from reeltally.stores.staged import StagedTable

_LEADERBOARD_SCHEMA = (
    "period INT, pos INT, title STRING, audience BIGINT, audience_text STRING"
)
_REJECTS_SCHEMA = (
    "batch_seq BIGINT, entry_pos INT, area_id BIGINT, reason STRING, raw_text STRING"
)


class TotalsStore:
    """Totals per period and title in ``<root>/totals``, with the underlying entries in ``<root>/weekly``.

    Each run aggregates only previously unseen entries and rewrites only the affected periods. Loads are therefore
    idempotent: replaying a batch or restarting after a failure never loses or double-counts a week.
    """

    extra_sums: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        schema = ", ".join(
            [MERGEABLE_TOTALS_SCHEMA, *(f"{name} BIGINT" for name in self.extra_sums)]
        )
        self.totals = StagedTable(
            PartitionedTable(spark, f"{root}/totals", schema), root
        )
        self.weekly = create_weekly_ledger(spark, f"{root}/weekly")

    def read(self, periods: list[int] | None = None) -> DataFrame:
        """Return the totals for the given periods, or for all periods by default."""
        return self.totals.table.read(periods)

    def seed(self, totals_df: DataFrame) -> None:
        """Initialise a new store from existing totals."""
        zero_columns = {name: lit(0).cast("bigint") for name in self.extra_sums}
        self.totals.seed(to_mergeable_totals(totals_df).withColumns(zero_columns))

    def load(self, entries: DataFrame, **metadata: int) -> None:
        """Merge entries into the totals in a single run. For duplicates across runs, the earlier run's entry is kept."""
        self._load(
            self.totals.begin(), InputBatch(entries, self.weekly.locator), **metadata
        )

    def load_next(self, feed_df: DataFrame, through: int | None = None) -> None:
        """Load the batches after the stored high-water mark, up to and including ``batch_seq`` ``through``."""
        self.totals.begin()
        high_water_mark = self.totals.log.notes().get("loaded_through")
        if high_water_mark is not None:
            feed_df = feed_df.filter(col("batch_seq") > high_water_mark)
        if through is None:
            through = feed_df.agg(F.max("batch_seq")).first()[0]
        if through is not None and (
            high_water_mark is None or through > high_water_mark
        ):
            self.load(
                feed_df.filter(col("batch_seq") <= through), loaded_through=through
            )

    def _load(self, run_id: int, batch: InputBatch, **metadata: int) -> None:
        inserted_df = self.weekly.admit(
            select_first_arrivals(batch.rows), run_id, batch
        )
        periods = self.totals.partitions_touched_by(
            assign_period(self.weekly.due_weeks(run_id))
        )
        self._add(run_id, self._due_now(inserted_df, run_id), periods, **metadata)

    def _due_now(self, inserted_df: DataFrame, run_id: int) -> DataFrame:
        return inserted_df

    def _add(
        self, run_id: int, weekly_df: DataFrame, periods: list[int], **metadata: int
    ) -> None:
        # Isolating the matched totals costs an extra scan of both sides, so it only helps if the totals are larger.
        # It also leaves unmatched seed rows unchanged, so a seeded store always takes that path.
        single_pass = not self.totals.was_seeded() and self.totals.table.size(
            periods
        ) <= self.weekly.size(run_id)
        self.totals.commit(
            run_id,
            merge_totals(self.read(periods), weekly_df, self.extra_sums, single_pass),
            **metadata,
        )


class ResponseTotalsStore(TotalsStore):
    """A totals store that ingests raw chart responses and accumulates rejects in ``<root>/quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._rejects = DedupLedger(
            spark,
            f"{root}/quarantine",
            _REJECTS_SCHEMA,
            key=ARRIVAL_ORDER,
            locator=["batch_seq"],
        )

    def load_responses(self, responses_df: DataFrame) -> None:
        """Validate responses and load their valid entries in a single run. Each response is parsed only once."""
        parsed_df = materialize(parse_chart_responses(responses_df))
        self._rejects.admit(
            get_chart_rejects(parsed_df),
            self.totals.begin(),
            parsed_df.filter("reason IS NOT NULL"),
        )
        self.load(good_entries(parsed_df))

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected responses and entries, with their reason and raw text."""
        return self._rejects.before(self.totals.log.next_run()).drop("run")


class BackfilledTotalsStore(TotalsStore):
    """A totals store that aggregates only on-time entries on load, so that only the latest periods are rewritten.

    Late entries are held in ``<root>/late`` until ``backfill`` merges them in. The totals track how much of
    the audience was backfilled.
    """

    extra_sums = ("backfilled_audience", "late_entries")

    def __init__(self, spark: SparkSession, root: str, grace_days: int = GRACE_DAYS):
        super().__init__(spark, root)
        self.weekly = create_lateness_ledger(spark, self.weekly.path, grace_days)
        self.late = RunPartitionedTable(spark, f"{root}/late", WEEKLY_SCHEMA)

    def backfill(self) -> None:
        """Merge the late entries received since the last backfill into the totals."""
        run_id = self.totals.begin()
        self.weekly.record_nothing(run_id)
        self.late.record_nothing(run_id)
        pending_df = self.late.before(run_id).filter(
            col("run") >= self.totals.log.notes().get("backfilled_before", 0)
        )
        backfill_columns = {
            "backfilled_audience": col("audience"),
            "late_entries": lit(1),
        }
        self._add(
            run_id,
            pending_df.withColumns(backfill_columns),
            self.totals.partitions_touched_by(pending_df),
            backfilled_before=run_id,
        )

    def audience_by_route(self) -> DataFrame:
        """Return the on-time, backfilled and total audience per period and title."""
        streamed_audience = col("audience") - col("backfilled_audience")
        return self.read().select(
            "period",
            "title",
            streamed_audience.alias("streamed_audience"),
            "backfilled_audience",
            "audience",
            "late_entries",
        )

    def _due_now(self, inserted_df: DataFrame, run_id: int) -> DataFrame:
        self.late.record(inserted_df.filter("late"), run_id)
        return inserted_df.filter("NOT late").withColumns(
            {name: lit(0) for name in self.extra_sums}
        )


class LeaderboardStore(TotalsStore):
    """A totals store that also publishes each quarter's top ``k`` titles to ``<root>/leaderboard`` after every load.

    The ranking is recomputed from the whole quarter, because refunds can drop a title out of the top ``k``.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        super().__init__(spark, root)
        self._board = PartitionedTable(
            spark, f"{root}/leaderboard", _LEADERBOARD_SCHEMA
        )
        self._k = k

    def leaderboard(self) -> DataFrame:
        """Return the most recently published leaderboard."""
        return self._board.read().select(column_names(_LEADERBOARD_SCHEMA))

    def _load(self, run_id: int, batch: InputBatch, **metadata: int) -> None:
        super()._load(run_id, batch, **metadata)
        # On the first run, every stored period comes from this batch.
        totals_df = self.read() if run_id == 0 else self.read(self._periods_of(batch))
        self._board.replace_partitions(title_leaderboard(totals_df, self._k))

    def _periods_of(self, batch: InputBatch) -> list[int]:
        # Use all weeks in the batch, not just newly inserted ones: a replay must publish what a failed run missed.
        return self.totals.partitions_touched_by(
            filter_valid_entries(create_weeks_df(self._board.spark, batch.weeks))
        )
