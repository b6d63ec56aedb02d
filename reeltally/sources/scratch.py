"""Helpers for persisting intermediate results so that they survive executor loss.

Results are written under the shared directory configured in ``spark.checkpoint.dir``. The returned
DataFrames read from it lazily, so cleanup is left to that directory's retention policy.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if it is set, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This has slightly more overhead than ``checkpoint``, but enables column pruning and predicate pushdown
    downstream, and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(summary_df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Prepare a narrow per-group aggregate for joining back to its source rows.

    Up to ``max_rows`` rows, it is computed once and broadcast. Otherwise it is materialized for a shuffle join.
    """
    broadcast_df = try_broadcast(summary_df, max_rows)
    return materialize(summary_df) if broadcast_df is None else broadcast_df


def try_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect a narrow DataFrame and return it with a broadcast hint, or None if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()
