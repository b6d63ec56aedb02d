"""Joins between rows and per-key aggregates when the join key may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame just aggregated by the join key, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. The join would otherwise reuse the aggregate's partitioning, sending all rows for a hot key to
    one task. Rebalancing the aggregate, which is the smaller side, adds the required shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), list(on), how)
