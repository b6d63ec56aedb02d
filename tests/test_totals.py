import pytest

from reeltally.operators import leaderboards
from reeltally.operators.totals import TOTALS_COLUMNS, compute_period_totals
from reeltally.plans import loads
from reeltally.sources.schemas import CHART_ENTRIES
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    list_parquet_files,
    make_entry,
    make_df,
    make_totals_row,
    values,
    monday_of_week,
    write_tables,
)


@pytest.fixture
def season(spark):
    """Return totals for three quarters, computed from a feed in which batch 3 duplicates batch 2."""
    rows = [
        make_entry(1, 1, 4, "Alpha", 1000),
        make_entry(1, 2, 4, "나무", 400, item_id="102"),
        make_entry(2, 1, 5, "Alpha", 500),
        make_entry(2, 2, 5, "Gamma", 400, item_id="103"),
        make_entry(3, 1, 5, "Alpha", 500),
        make_entry(3, 2, 5, "Gamma", 400, item_id="103"),
        make_entry(4, 1, 14, "Delta", 1800),
        make_entry(4, 2, 14, "Alpha", 700),
        make_entry(4, 3, 14, "Gamma", 400, item_id="103"),
        make_entry(5, 1, 27, "Echo", 900),
    ]
    return compute_period_totals(make_df(spark, rows, CHART_ENTRIES))


def test_period_leaderboard_breaks_ties_by_item_id(season):
    assert values(
        leaderboards.period_leaderboard(season, 2),
        "period",
        "pos",
        "title",
        "audience_text",
    ) == [
        (20191, 1, "Alpha", "1,500"),
        (20191, 2, "나무", "400"),
        (20192, 1, "Delta", "1,800"),
        (20192, 2, "Alpha", "700"),
        (20193, 1, "Echo", "900"),
    ]


def test_pooled_leaderboard_lists_title_per_quarter_and_deduplicates_equal_results(
    season,
):
    assert values(
        leaderboards.pooled_leaderboard(season), "pos", "title", "audience"
    ) == [
        (1, "Delta", 1800),
        (2, "Alpha", 1500),
        (3, "Echo", 900),
        (4, "Alpha", 700),
        (5, "Gamma", 400),
        (6, "나무", 400),
    ]


def test_summed_leaderboard_aggregates_across_quarters(season):
    leaderboard = values(
        leaderboards.summed_leaderboard(season, 4), "pos", "title", "audience"
    )
    assert leaderboard == [
        (1, "Alpha", 2200),
        (2, "Delta", 1800),
        (3, "Echo", 900),
        (4, "Gamma", 800),
    ]


def test_first_and_last_values_are_ordered_by_week_and_preserve_nulls(spark):
    rows = [
        make_entry(1, 1, 3, "A", 1, audience_cum=5),
        make_entry(2, 1, 2, "A", None, audience_cum=900),
        make_entry(3, 1, 1, "A", 10, item_id="earliest week", open_date=None),
        make_entry(4, 1, 3, "A", 100, audience_cum=7),
    ]
    result_df = compute_period_totals(make_df(spark, rows, CHART_ENTRIES))
    assert values(result_df, *TOTALS_COLUMNS) == [
        (20191, "A", "earliest week", None, 11, 5, 2700, 6, monday_of_week(3))
    ]


def test_totals_are_unaffected_by_duplicates_and_repartitioning(spark, many_partitions):
    rows = make_edge_case_tables()["chart_entries"]
    duplicate_rows = [
        row | {"batch_seq": row["batch_seq"] + 10_000, "audience": 1} for row in rows
    ]
    original_df = make_df(spark, rows, CHART_ENTRIES)
    duplicated_df = make_df(spark, duplicate_rows + rows, CHART_ENTRIES).repartition(7)
    assert values(compute_period_totals(duplicated_df)) == values(
        compute_period_totals(original_df)
    )


def test_reloading_quarter_without_entries_clears_only_that_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        stored_totals=[
            make_totals_row(20191, "Kept"),
            make_totals_row(20192, "Replaced"),
            make_totals_row(20193, "Emptied"),
        ],
        chart_entries=[
            make_entry(1, 1, 14, "Fresh"),
            make_entry(2, 1, 1, "Other quarter"),
        ],
    )
    table_path = tmp_path / "totals"
    loads.reload_one_quarter(spark, data_dir, 20192, str(table_path))
    untouched_files = list_parquet_files(table_path) - list_parquet_files(
        table_path / "period=20193"
    )
    result_df = loads.reload_one_quarter(spark, data_dir, 20193, str(table_path))
    assert values(result_df, "period", "title") == [(20191, "Kept"), (20192, "Fresh")]
    assert untouched_files <= list_parquet_files(table_path)


def test_failed_reload_preserves_existing_partition(spark, tmp_path, many_partitions):
    overflow_entries = [
        make_entry(area_id, 1, 14, "A", 2**60, area_id=area_id) for area_id in range(8)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        stored_totals=[make_totals_row(20192, "Old")],
        chart_entries=overflow_entries,
    )
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        loads.reload_one_quarter(spark, data_dir, 20192, str(tmp_path / "totals"))
    assert values(spark.read.parquet(str(tmp_path / "totals")), "title") == [("Old",)]
