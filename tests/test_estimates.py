import pytest
from pyspark.sql.functions import col, count_distinct, floor, lit, when

from reeltally.operators import sketches
from reeltally.plans import estimates
from reeltally.plans.shared_sql import PERIOD, WEEKLY
from tests.support import (
    make_entry,
    run_duckdb_query,
    values,
    monday_of_week,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_feed(spark):
    """Build one quarter of entries with a few heavy hitters and far more distinct titles than a sketch can hold."""
    row_id = col("id")
    film_id = (
        when(row_id % 2 == 0, floor(200_000 / (row_id + 1)))
        .otherwise(row_id)
        .cast("string")
    )
    return spark.range(0, 200_000, numPartitions=4).select(
        lit(monday_of_week(1)).alias("week_start"),
        (row_id % 50).alias("area_id"),
        film_id.alias("item_id"),
        film_id.alias("title"),
    )


def assert_heavy_hitters(reported, true_counts):
    row_count_by_period = {}
    for (period, _), count in true_counts.items():
        row_count_by_period[period] = row_count_by_period.get(period, 0) + count
    assert {
        key
        for key, count in true_counts.items()
        if count >= row_count_by_period[key[0]] / 1000
    } <= {row[:2] for row in reported}
    for period, title, estimated_count, row_count in reported:
        assert row_count == row_count_by_period[period]
        assert (
            abs(estimated_count - true_counts[period, title])
            <= row_count / 2000
            <= true_counts[period, title]
        )


def test_distinct_counts_are_exact_below_sketch_capacity(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(period, 0), count(DISTINCT item_id), count(DISTINCT title),
            count(DISTINCT (area_id, item_id)) FILTER (item_id IS NOT NULL)
        FROM (SELECT *, {PERIOD} AS period FROM chart_entries WHERE week_start IS NOT NULL)
        GROUP BY ROLLUP (period) HAVING count(*) > 0"""
    assert values(estimates.approx_quarter_reach(spark, data_dir)) == sorted(
        run_duckdb_query(exact_sql, data_dir).fetchall()
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    wide_feed,
):
    exact_counts = wide_feed.agg(
        count_distinct("item_id"), count_distinct("area_id", "item_id")
    ).first()
    estimates_df = sketches.estimate_distinct_counts(wide_feed)
    assert (
        values(estimates_df, "films", "bookings")
        == [pytest.approx(tuple(exact_counts), rel=0.05)] * 2
    )
    assert values(
        sketches.estimate_distinct_counts(wide_feed.union(wide_feed).repartition(3))
    ) == values(estimates_df)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    measures = run_duckdb_query(
        f"""WITH {WEEKLY} SELECT period, measure, list(amount)
        FROM weekly UNPIVOT (amount FOR measure IN (audience, sales, screens)) GROUP BY ALL""",
        data_dir,
    )
    amounts_by_key = {
        (period, measure): amounts for period, measure, amounts in measures.fetchall()
    }
    result = values(estimates.approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, pct) for key in sorted(amounts_by_key) for pct in (50, 90, 99)
    ]
    for period, measure, pct, n, estimate in result:
        amounts = amounts_by_key[period, measure]
        assert n == len(amounts) and estimate in amounts
        assert sum(amount < estimate for amount in amounts) <= n * (pct + 0.5) / 100
        assert sum(amount <= estimate for amount in amounts) >= n * (pct - 0.5) / 100


def test_estimates_handle_quarters_with_all_null_columns(spark, tmp_path):
    entries = [
        make_entry(1, 1, 1, None, item_id=None),
        make_entry(2, 1, 14, "A", None, item_id=None, sales=None),
    ]
    data_dir = write_tables(tmp_path, chart_entries=entries)
    assert values(estimates.approx_quarter_reach(spark, data_dir)) == [
        (0, 0, 1, 0),
        (20191, 0, 0, 0),
        (20192, 0, 1, 0),
    ]
    assert values(estimates.approx_measure_quantiles(spark, data_dir, [50])) == [
        (20192, "screens", 50, 1, 2)
    ]
    assert values(estimates.approx_leading_titles(spark, data_dir)) == [
        (20192, "A", 1, 1)
    ]


def test_frequent_titles_are_within_error_bounds(spark, data_dir):
    exact_counts = run_duckdb_query(
        f"""SELECT {PERIOD}, title, count(*) FROM chart_entries
        WHERE week_start IS NOT NULL AND title IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    true_counts = {
        (period, title): count for period, title, count in exact_counts.fetchall()
    }
    assert_heavy_hitters(
        values(estimates.approx_leading_titles(spark, data_dir)), true_counts
    )


def test_high_cardinality_frequent_titles_are_within_error_bounds(wide_feed):
    true_counts = {
        (20191, title): count
        for title, count in wide_feed.groupBy("title").count().collect()
    }
    assert_heavy_hitters(values(sketches.find_frequent_titles(wide_feed)), true_counts)
