"""Merge-on-read tables, for data where partitioning cannot co-locate the updated keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.stores.ledger import RunPartitionedTable
from reeltally.stores.runs import RunLog

COMPACTION_INTERVAL = 50


class MergeOnReadTable:
    """A table where each run appends only its own changes to ``<root>/changes``.

    ``merge_fn`` reduces rows of the schema to one per key and is applied at read time. Every ``fold_every`` runs,
    the table is compacted into a snapshot in ``<root>/folded``, so a read never merges more than that many runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fold_every: int,
    ):
        self.log = RunLog(spark, f"{root}/runs")
        self._changes, self._folded = (
            RunPartitionedTable(spark, f"{root}/{name}", schema)
            for name in ("changes", "folded")
        )
        self._combine = merge_fn
        self._fold_every = fold_every

    def read(self) -> DataFrame:
        """Return the table as of the last finished run."""
        return self._as_of(self.log.next_run() - 1)

    def commit(self, run_id: int, changes_df: DataFrame) -> None:
        """Commit a run's changes. Until the commit completes, readers see none of them and the run can be retried."""
        self._changes.record(changes_df, run_id)
        last_compacted_run = self._last_fold()
        if run_id - last_compacted_run >= self._fold_every:
            self._folded.record(self._as_of(run_id), run_id)
            last_compacted_run = run_id
        self.log.mark_finished(run_id, {"last_fold": last_compacted_run})

    def _last_fold(self) -> int:
        return self.log.notes().get("last_fold", -1)

    def _as_of(self, run_id: int) -> DataFrame:
        last_compacted_run = self._last_fold()
        snapshot_df = self._folded.runs(
            [last_compacted_run] if last_compacted_run >= 0 else []
        )
        return self._combine(
            snapshot_df.union(
                self._changes.runs(range(last_compacted_run + 1, run_id + 1))
            )
        )
