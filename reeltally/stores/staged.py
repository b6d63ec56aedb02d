"""Exactly-once read-modify-write updates to a Parquet table."""

from pyspark.sql import DataFrame

from reeltally.sources.files import SharedFolder
from reeltally.sources.parquet import PartitionedTable, publish
from reeltally.stores.runs import RunMetadata, RunLog


class StagedTable:
    """A partitioned table whose new partitions are written to a staging directory and then swapped in.

    Until a run is marked as staged, the table is unchanged and the run can safely be retried. After
    that, only directory moves remain, and they can be resumed at any point. ``begin`` can therefore
    recover a consistent table from storage alone after any failure. Rows are written only once, and
    the replaced partitions are archived in ``<work_dir>/replaced``.
    """

    def __init__(self, table: PartitionedTable, work_dir: str):
        self.table = table
        self.log = RunLog(table.spark, f"{work_dir}/runs")
        self._staging = f"{work_dir}/staging"
        self._replaced = f"{work_dir}/replaced"

    def begin(self) -> int:
        """Complete any run that was interrupted while publishing, and return the next run ID."""
        run_id = self.log.next_run()
        metadata = self.log.staged_notes(run_id)
        if metadata is None:
            return run_id
        self._publish_staged(run_id, metadata)
        return run_id + 1

    def seed(self, df: DataFrame, **metadata: int) -> None:
        """Write the initial contents of a new table. A table that already has a run is not reseeded."""
        if self.begin() == 0:
            self.table.replace_partitions(df)
            self.log.mark_finished(0, metadata)

    def was_seeded(self) -> bool:
        """Return whether the table was seeded. A seed is the only run that finishes without being staged."""
        return self.log.next_run() > 0 and self.log.staged_notes(0) is None

    def commit(self, run_id: int, df: DataFrame, **metadata: int) -> None:
        """Commit a run by overwriting the partitions present in ``df``."""
        metadata = self.log.notes() | metadata
        publish(df, self._staging, [self.table.partition_by])
        self.log.mark_staged(run_id, metadata)
        self._publish_staged(run_id, metadata)

    def partitions_touched_by(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values in ``df``. The result is bounded by the table's partition count."""
        return [
            row[0] for row in df.select(self.table.partition_by).distinct().collect()
        ]

    def _publish_staged(self, run_id: int, metadata: RunMetadata) -> None:
        staging_dir = SharedFolder(self.table.spark, self._staging)
        archive_dir = SharedFolder(self.table.spark, f"{self._replaced}/run={run_id}")
        for path in staging_dir.paths(f"{self.table.partition_by}=*"):
            self.table.swap_in(path.rpartition("/")[2], staging_dir, archive_dir)
        self.log.mark_finished(run_id, metadata)
