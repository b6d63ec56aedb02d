"""Join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from reeltally.operators.arrivals import deduplicate_entries, filter_valid_entries
from reeltally.operators.skew import skew_aware_join


def filter_existing_entries(
    entries: DataFrame, totals: DataFrame, key: str = "title"
) -> DataFrame:
    """Return deduplicated entries whose ``key`` already exists in ``totals`` for their period."""
    return _join_stored_totals(entries, totals, key, "left_semi")


def filter_new_entries(
    entries: DataFrame, totals: DataFrame, key: str = "title"
) -> DataFrame:
    """Return deduplicated entries whose ``key`` does not yet exist in ``totals`` for their period."""
    return _join_stored_totals(entries, totals, key, "left_anti")


def natural_outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join on all shared columns.

    ``side`` gives each row's source: ``both``, ``left`` or ``right``. Adaptive query execution cannot split
    a skewed key in a full outer join, so this is implemented as an inner join plus an anti join for each side.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The tables have no column in common")
    # Struct comparison treats null fields as equal, which makes a plain equi-join null-safe.
    left, right = (
        df.withColumn("_shared", struct(*join_keys)).drop(*join_keys)
        for df in (left, right)
    )
    merged = union_by_name(
        [
            left.join(right, "_shared").withColumn("side", lit("both")),
            _find_unmatched_rows(left, right).withColumn("side", lit("left")),
            _find_unmatched_rows(right, left).withColumn("side", lit("right")),
        ]
    )
    return merged.select("_shared.*", *merged.columns[1:])


def align_by_position(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join two rankings on ``pos`` within each group, padding the shorter one with nulls."""
    return left.join(right, [*group_cols, "pos"], "full_outer")


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_distinct_totals(totals: DataFrame) -> DataFrame:
    """Return the distinct results across all quarters, without summing them. ``periods`` counts each one's occurrences."""
    return totals.groupBy("title", "open_date", "audience").agg(
        count("*").alias("periods")
    )


def _join_stored_totals(
    entries: DataFrame, totals: DataFrame, key: str, how: str
) -> DataFrame:
    return deduplicate_entries(
        filter_valid_entries(entries, key).join(
            totals.select("period", key), ["period", key], how
        )
    )


def _find_unmatched_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    return skew_aware_join(
        df, other.select("_shared").distinct(), ["_shared"], "left_anti"
    )
