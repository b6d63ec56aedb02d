"""The commit log for a store's runs."""

import json

from pyspark.sql import SparkSession

from reeltally.sources.files import SharedFolder

RunMetadata = dict[str, int]


class RunLog:
    """A directory with a small JSON marker file for each stage that a run has reached.

    Run IDs are consecutive from 0, and a store has a single writer at a time. A run that fails before
    it is staged leaves no marker, and the next attempt reuses its ID and directories. Each marker
    holds metadata, such as the last batch loaded, which is carried forward to later runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = SharedFolder(spark, path)

    def next_run(self) -> int:
        """Return the ID of the first unfinished run."""
        return self._folder.count("*.finished.json")

    def notes(self) -> RunMetadata:
        """Return the metadata of the last finished run."""
        return self._read(self.next_run() - 1, "finished") or {}

    def staged_notes(self, run_id: int) -> RunMetadata | None:
        """Return the metadata that a run was staged with, or None if it was never staged."""
        return self._read(run_id, "staged")

    def mark_staged(self, run_id: int, metadata: RunMetadata) -> None:
        self._folder.create_text(
            _stage_filename(run_id, "staged"), json.dumps(metadata)
        )

    def mark_finished(self, run_id: int, metadata: RunMetadata | None = None) -> None:
        self._folder.create_text(
            _stage_filename(run_id, "finished"), json.dumps(metadata or {})
        )

    def _read(self, run_id: int, stage: str) -> RunMetadata | None:
        text = self._folder.read_text(_stage_filename(run_id, stage))
        return None if text is None else json.loads(text)


def _stage_filename(run_id: int, stage: str) -> str:
    return f"{run_id:08d}.{stage}.json"
