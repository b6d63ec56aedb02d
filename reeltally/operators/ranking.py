"""Top-k selection and full rankings that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reeltally.sources.scratch import broadcast_if_small, checkpoint, materialize

SortOrder = Sequence[Column | str]


def audience_order(*tie_breakers: Column | str) -> SortOrder:
    """Return a sort order of audience descending, then the tie-breakers ascending."""
    return [desc("audience"), *tie_breakers]


def chart_order() -> SortOrder:
    """Return the sort order for stored totals within a quarter. It produces no ties."""
    return audience_order("item_id", "title")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based position in ``pos``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, but applies
    only up to a configured threshold. For larger ``k``, fall back to ``with_row_number``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_k = with_row_number(df, order_by, group_cols).filter(col("pos") <= k)
        return top_k.withColumn("pos", col("pos").cast("int"))
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", position).filter(col("pos") <= k)


def top_k_per_period(totals: DataFrame, k: int) -> DataFrame:
    """Return each quarter's top ``k`` rows by audience, with a 1-based position in ``pos``."""
    return top_k_per_group(totals, ["period"], chart_order(), k)


def top_k_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the global top ``k`` rows, with a 1-based position in ``pos``. The window runs on only ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("pos", row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    name: str = "pos",
    few_groups: bool = True,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. ``group_cols`` must not contain nulls.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the group's row
    count in earlier partitions. The partitioned data is checkpointed first, because range boundaries are
    sampled and both downstream steps must see the same ones. With ``few_groups``, the offsets are broadcast
    if small enough; otherwise they are materialized without attempting a broadcast.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    last_position = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (last_position - col("_last")).alias("_shift")
    )
    offsets = broadcast_if_small(offsets) if few_groups else materialize(offsets)
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(name)
    )
