import random

import pytest

from reeltally.operators.combine import natural_outer_join, union_by_name
from reeltally.operators.leaderboards import compute_rank_changes
from reeltally.operators.ranking import chart_order, with_row_number, top_k_per_period
from reeltally.sources.schemas import STORED_TOTALS
from tests.support import make_df, make_totals_row, values


def make_skewed_totals():
    """Build skewed totals: most rows fall in one quarter, and most of those tie on audience."""
    rng = random.Random(1)
    return [
        make_totals_row(
            rng.choice([20191] * 8 + [20192, 20193]),
            f"Film {n}",
            rng.choice([7, 7, 7, n]),
            item_id=str(n % 3),
        )
        for n in range(2000)
    ]


def expected_positions(rows):
    expected = []
    for period in sorted({row["period"] for row in rows}):
        ranked = sorted(
            (-row["audience"], row["item_id"], row["title"])
            for row in rows
            if row["period"] == period
        )
        expected += [
            (period, pos, title) for pos, (_, _, title) in enumerate(ranked, 1)
        ]
    return expected


def test_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    rows = make_skewed_totals()
    numbered_df = with_row_number(
        make_df(spark, rows, STORED_TOTALS), chart_order(), ["period"]
    )
    assert values(numbered_df, "period", "pos", "title") == expected_positions(rows)


@pytest.mark.parametrize("k", [10, 1200])
def test_top_k_per_period_handles_small_and_large_k(spark, many_partitions, k):
    rows = make_skewed_totals()
    top_k_df = top_k_per_period(make_df(spark, rows, STORED_TOTALS), k)
    assert values(top_k_df, "period", "pos", "title") == [
        row for row in expected_positions(rows) if row[1] <= k
    ]


def test_rank_changes_compare_with_previous_available_period(spark):
    rows = [
        make_totals_row(20181, "Riser", -(2**63)),
        make_totals_row(20181, "Old hit", 2**63 - 1),
        make_totals_row(20181, "Other", 0),
    ]
    rows += [make_totals_row(20193, "Riser", 9), make_totals_row(20193, "New", 8)]
    assert values(
        compute_rank_changes(make_df(spark, rows, STORED_TOTALS), 2),
        "period",
        "title",
        "previous_pos",
    ) == [
        (20181, "Old hit", None),
        (20181, "Other", None),
        (20193, "New", None),
        (20193, "Riser", 3),
    ]


def test_natural_outer_join_is_null_safe_and_fans_out_duplicate_keys(
    spark, many_partitions
):
    left_df = make_df(
        spark,
        [{"k": k, "a": a} for k, a in [(None, 1), (None, 2), (1, 3), (1, 3)]],
        "k INT, a INT",
    )
    right_df = make_df(
        spark,
        [{"k": k, "b": b} for k, b in [(None, 4), (None, 5), (2, 6)]],
        "k INT, b INT",
    )
    assert values(natural_outer_join(left_df, right_df), "k", "a", "b", "side") == [
        *((None, a, b, "both") for a in (1, 2) for b in (4, 5)),
        (1, 3, None, "left"),
        (1, 3, None, "left"),
        (2, None, 6, "right"),
    ]
    with pytest.raises(ValueError):
        natural_outer_join(left_df.drop("k"), right_df)


def test_union_by_name_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    narrow_df = make_df(spark, [{"a": 1}], "a INT")
    wide_df = make_df(spark, [{"b": 2, "a": 3}], "b INT, a INT")
    assert values(union_by_name([narrow_df, narrow_df, wide_df])) == [
        (1, None),
        (1, None),
        (3, 2),
    ]
