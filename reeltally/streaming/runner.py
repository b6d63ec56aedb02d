"""Helpers for running checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def create_checkpointed_writer(
    stream_df: DataFrame, out_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``<out_dir>/progress`` and resumes from there."""
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{out_dir}/progress"
    ).trigger(**trigger_options)


def load_each_batch(
    stream_df: DataFrame,
    load_fn: Callable[[DataFrame], None],
    out_dir: str,
    trigger_interval: str | None,
) -> None:
    """Call ``load_fn`` on each micro-batch until the query finishes or is stopped.

    Spark replays a micro-batch after a failure. This is safe because stores skip rows they have already processed.
    """
    create_checkpointed_writer(stream_df, out_dir, trigger_interval).foreachBatch(
        lambda batch_df, _: load_fn(batch_df)
    ).start().awaitTermination()
