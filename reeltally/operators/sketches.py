"""Approximate aggregations using fixed-size sketches. Each needs one scan and shuffles only a few rows per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from reeltally.operators.arrivals import filter_valid_entries

ALL_PERIODS = 0

# Retaining 2**14 hashes gives exact counts up to that cardinality, and a standard error of 0.8% above it.
_THETA_LG_NOM_ENTRIES = 14
# The relative rank error of Spark's approximate percentiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch that tracks n titles overcounts by less than this factor * total rows / n.
_OVERCOUNT_FACTOR = 3.5


def estimate_distinct_counts(entries: DataFrame) -> DataFrame:
    """Estimate distinct ``films``, ``titles`` and ``bookings`` (film-area pairs) per period and for ``ALL_PERIODS``.

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    sketch_keys = {
        "films": _hash_sketch_key("item_id"),
        "titles": _hash_sketch_key("title"),
        "bookings": _hash_sketch_key("item_id", "area_id"),
    }
    sketches = (
        filter_valid_entries(entries)
        .groupBy("period")
        .agg(
            *(
                theta_sketch_agg(key, _THETA_LG_NOM_ENTRIES).alias(name)
                for name, key in sketch_keys.items()
            )
        )
    )
    return (
        sketches.withColumn("period", explode(array("period", lit(ALL_PERIODS))))
        .groupBy("period")
        .agg(
            *(
                theta_sketch_estimate(
                    theta_union_agg(name, _THETA_LG_NOM_ENTRIES)
                ).alias(name)
                for name in sketch_keys
            )
        )
    )


def estimate_quantiles(
    weekly: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles, returning one row per period, ``measure`` and ``pct``.

    ``n`` is the exact count of non-null values, and ``estimate`` is always one of those values.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = weekly.groupBy("period").agg(
        *(
            struct(
                count(name).alias("n"),
                percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("at"),
            ).alias(name)
            for name in measures
        )
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "summary.at")).alias(
        "pct", "estimate"
    )
    unpivoted = summaries.unpivot(
        "period", list(measures), "measure", "summary"
    ).select("*", estimates)
    return unpivoted.select("period", "measure", "pct", "summary.n", "estimate")


def find_frequent_titles(entries: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the titles that account for at least ``min_share`` of each period's rows, including duplicates.

    The error in ``listings`` is less than a quarter of that share. Filtering at three quarters of it
    therefore returns every title that reaches ``min_share``, and none below half of it.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share must lie above 0 and not above 1")
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_OVERCOUNT_FACTOR / (min_share / 4))
    summaries = (
        filter_valid_entries(entries, "title")
        .groupBy("period")
        .agg(
            call_function(
                "approx_top_k",
                col("title"),
                lit(num_candidates),
                lit(max_items_tracked),
            ).alias("leaders"),
            count("*").alias("period_rows"),
        )
    )
    candidates = summaries.select(
        "period", inline("leaders").alias("title", "listings"), "period_rows"
    )
    return candidates.filter(col("listings") >= 0.75 * min_share * col("period_rows"))


def _hash_sketch_key(required_col: str, *other_cols: str) -> Column:
    """Hash the key columns, or return null if ``required_col`` is null.

    Hashing is needed because sketches ignore empty strings as well as nulls.
    """
    return when(isnotnull(required_col), xxhash64(required_col, *other_cols))
