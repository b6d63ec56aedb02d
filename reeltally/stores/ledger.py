"""Ledgers of already processed rows, used to deduplicate across runs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from reeltally.functions.dates import is_late
from reeltally.operators.arrivals import CHART_ENTRY_KEY
from reeltally.sources.files import SharedFolder
from reeltally.sources.parquet import PartitionedTable
from reeltally.sources.schemas import CHART_ENTRIES, column_names, empty_dataframe
from reeltally.sources.scratch import try_broadcast

WEEKLY_SCHEMA = f"{CHART_ENTRIES}, period INT"

_CHART_LOCATOR_COLUMNS = ["week_start", "area_id"]
# A locator is one or two numeric values, so this limit keeps the broadcast to a few megabytes.
_MAX_BROADCAST_LOCATORS = 500_000


@dataclass(frozen=True)
class RunPartitionedTable:
    """An append-only table partitioned by run and subpartitioned by the ``split_by`` columns."""

    spark: SparkSession
    path: str
    schema: str
    split_by: Sequence[str] = ()

    def before(self, run_id: int) -> DataFrame:
        """Return the rows from runs before ``run_id``, including the ``run`` column."""
        return self._table().read().filter(f"run < {run_id}")

    def runs(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given runs without listing other partitions. The runs must exist and have no subpartitions."""
        paths = [f"{self.path}/run={run_id}" for run_id in numbers]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def size(self, run_id: int) -> int:
        """Return the size of a run's partition in bytes."""
        return self._table().size([run_id])

    def record(self, df: DataFrame, run_id: int) -> DataFrame:
        """Write a run's partition, overwriting any unfinished attempt, and return the rows read back from storage."""
        return self._table().replace_partition(
            run_id, df.selectExpr(column_names(self.schema)), self.split_by
        )

    def record_nothing(self, run_id: int) -> None:
        """Clear any rows left by an unfinished attempt, so that a run with no output doesn't inherit them."""
        if self._table().has_partition(run_id):
            self.record(empty_dataframe(self.spark, self.schema), run_id)

    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, f"{self.schema}, run INT", "run")


@dataclass(frozen=True)
class InputBatch:
    """The raw input of a run. Its locators and weeks are computed lazily and cached."""

    rows: DataFrame
    locator: Sequence[str]

    @cached_property
    def locators(self) -> DataFrame | None:
        """The distinct locator values with a broadcast hint, or None if there are too many to broadcast."""
        return try_broadcast(
            self.rows.select(*self.locator).distinct(), _MAX_BROADCAST_LOCATORS
        )

    @property
    def outline(self) -> DataFrame:
        """The smallest available DataFrame that contains every locator value."""
        return self.rows if self.locators is None else self.locators

    @cached_property
    def weeks(self) -> list[date]:
        """The distinct weeks in the batch. Requires ``week_start`` to be a locator column."""
        return collect_distinct_weeks(self.outline)


@dataclass(frozen=True, kw_only=True)
class DedupLedger(RunPartitionedTable):
    """A run-partitioned table with one row per ``key``.

    It acts as streaming deduplication state without a watermark: duplicates are detected however late they
    arrive, in both streaming and batch loads, and the state is stored in Parquet rather than on executors.

    ``locator`` is the numeric subset of the key used to prune the search for duplicates. Its first column
    should increase over time, so that a range filter on it can skip whole files.
    """

    key: Sequence[str]
    locator: Sequence[str]

    def unseen(
        self, df: DataFrame, run_id: int, source: DataFrame | InputBatch
    ) -> DataFrame:
        """Return the rows whose key does not appear in any earlier run.

        ``source`` is the raw input that ``df`` was derived from, where locators are cheaper to read. Callers
        that also need the locators should pass an ``InputBatch`` to reuse them.
        """
        if not self._table().has_partition():
            return df
        batch = (
            source
            if isinstance(source, InputBatch)
            else InputBatch(source, self.locator)
        )
        return df.join(
            self._near(batch, run_id).select(*self.key), list(self.key), "left_anti"
        )

    def admit(
        self, df: DataFrame, run_id: int, source: DataFrame | InputBatch
    ) -> DataFrame:
        """Insert and return the rows with ``unseen`` keys. ``df`` must already be unique on the key."""
        return self.record(self.unseen(df, run_id, source), run_id)

    def _near(self, batch: InputBatch, run_id: int) -> DataFrame:
        """Prune the ledger during the scan, so that a small run doesn't shuffle months of history."""
        candidates_df = self._within_reach(batch, run_id)
        return (
            candidates_df
            if batch.locators is None
            else candidates_df.join(batch.locators, list(self.locator), "left_semi")
        )

    def _within_reach(self, batch: InputBatch, run_id: int) -> DataFrame:
        range_column = self.locator[0]
        min_value, max_value = batch.outline.agg(
            F.min(range_column), F.max(range_column)
        ).first()
        return self.before(run_id).filter(
            col(range_column).between(lit(min_value), lit(max_value))
        )


class WeeklyLedger(DedupLedger):
    """A ledger subpartitioned by week, so that a batch reads only the files for the weeks it contains."""

    def record(self, df: DataFrame, run_id: int) -> DataFrame:
        return super().record(self._arranged(df), run_id)

    def weeks(self, week_starts: Sequence[date], run_id: int) -> DataFrame:
        """Return the rows for the given weeks from runs before ``run_id``."""
        return self._read_weeks("run=*", week_starts, run_id)

    def due_weeks(self, run_id: int) -> DataFrame:
        """Return the weeks for which a run wrote entries to aggregate immediately, based on its partition names."""
        return self._list_weeks(f"run={run_id}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance so that every task doesn't write a file for every week. Large weeks are still split.
        return df.hint("rebalance", "week_start")

    def _list_weeks(self, parent_glob: str) -> DataFrame:
        paths = SharedFolder(self.spark, self.path).paths(f"{parent_glob}/week_start=*")
        return create_weeks_df(self.spark, [path.rpartition("=")[2] for path in paths])

    def _read_weeks(
        self, parent_glob: str, week_starts: Sequence[date], run_id: int
    ) -> DataFrame:
        pattern = f"{parent_glob}/week_start={{{','.join(map(str, week_starts))}}}"
        paths = (
            SharedFolder(self.spark, self.path).paths(pattern) if week_starts else []
        )
        if not paths:
            return empty_dataframe(self.spark, self._table().schema)
        reader = self.spark.read.schema(self._table().schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).filter(f"run < {run_id}")

    def _within_reach(self, batch: InputBatch, run_id: int) -> DataFrame:
        return self.weeks(batch.weeks, run_id)


@dataclass(frozen=True, kw_only=True)
class LatenessLedger(WeeklyLedger):
    """A weekly ledger subpartitioned by ``late`` first, so that late and on-time entries can be read separately."""

    grace_days: int

    def weeks(self, week_starts: Sequence[date], run_id: int) -> DataFrame:
        # Older stores also contain runs partitioned by week only, and a single scan cannot read both layouts.
        return self._read_weeks("run=*/late=*", week_starts, run_id).unionByName(
            super().weeks(week_starts, run_id)
        )

    def due_weeks(self, run_id: int) -> DataFrame:
        return self._list_weeks(f"run={run_id}/late=false")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df).withColumn("late", is_late(self.grace_days))


def create_weekly_ledger(spark: SparkSession, path: str) -> WeeklyLedger:
    """Create a ledger of chart entries keyed by area, week and title."""
    return WeeklyLedger(
        spark,
        path,
        WEEKLY_SCHEMA,
        ["week_start"],
        key=CHART_ENTRY_KEY,
        locator=_CHART_LOCATOR_COLUMNS,
    )


def create_lateness_ledger(
    spark: SparkSession, path: str, grace_days: int
) -> LatenessLedger:
    """Create a ledger of chart entries that flags those arriving more than ``grace_days`` after their week."""
    schema = f"{WEEKLY_SCHEMA}, late BOOLEAN"
    partition_columns = ["late", "week_start"]
    return LatenessLedger(
        spark,
        path,
        schema,
        partition_columns,
        key=CHART_ENTRY_KEY,
        locator=_CHART_LOCATOR_COLUMNS,
        grace_days=grace_days,
    )


def collect_distinct_weeks(entries: DataFrame) -> list[date]:
    """Collect the distinct non-null ``week_start`` values. The result is small, as it is bounded by the calendar."""
    return [
        row.week_start
        for row in entries.select("week_start").dropna().distinct().collect()
    ]


def create_weeks_df(
    spark: SparkSession, week_starts: Sequence[date | str]
) -> DataFrame:
    """Create a DataFrame of ``week_start`` dates. It has a single partition, so grouping it needs no shuffle."""
    weeks_array = lit(list(map(str, week_starts))).cast("ARRAY<DATE>")
    return spark.range(1, numPartitions=1).select(
        explode(weeks_array).alias("week_start")
    )
