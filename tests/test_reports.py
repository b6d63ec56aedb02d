from urllib.parse import unquote

import pytest

from reeltally.operators.matrix import encode_genre_column_name
from reeltally.plans import genres
from reeltally.plans.reports import run_reports
from tests.support import (
    make_detail_body,
    make_detail_response,
    make_totals_row,
    values,
    write_tables,
)


def decode_genre_column(name):
    return unquote(name.removeprefix("genre_"))


@pytest.fixture
def small_season(tmp_path):
    """Write input tables for four quarters: two with equal genre counts, one with a different genre, one with none."""
    genres_by_code = {"code of A": ["Drama", "DRAMA", "Drama"], "code of B": [""]}
    return write_tables(
        tmp_path / "in",
        stored_totals=[
            make_totals_row(20191, "A"),
            make_totals_row(20192, "A"),
            make_totals_row(20193, "B", 5),
            make_totals_row(20194, "C", 1),
        ],
        film_catalog=[
            {"item_id": code, "genres": names} for code, names in genres_by_code.items()
        ],
        detail_payloads=[
            make_detail_response(n, code, make_detail_body(*genres_by_code[code]))
            for n, code in enumerate(genres_by_code)
        ],
    )


def test_genre_column_names_round_trip_and_are_case_insensitively_unique():
    names = [
        "Drama",
        "DRAMA",
        "drama",
        "Drama ",
        "%44rama",
        "",
        "period",
        "a.b`c",
        "É",
        "é",
        "K",
        "K",
        "실험",
    ]
    columns = [encode_genre_column_name(name) for name in names]
    assert columns[0] == "genre_Drama"
    assert [decode_genre_column(column) for column in columns] == names
    assert len({column.casefold() for column in columns}) == len(names)


def test_genre_matrix_has_one_row_per_quarter_and_nulls_for_missing_genres(
    spark, small_season, tmp_path
):
    genres.genre_matrix(spark, small_season, str(tmp_path))
    wide_df = spark.read.parquet(str(tmp_path / "genre_matrix"))
    assert [decode_genre_column(name) for name in wide_df.columns[1:]] == [
        "",
        "DRAMA",
        "Drama",
    ]
    assert values(wide_df) == [
        (20191, None, 1, 2),
        (20192, None, 1, 2),
        (20193, 1, None, None),
        (20194, None, None, None),
    ]


def test_per_quarter_tables_have_only_their_own_genre_columns(
    spark, small_season, tmp_path
):
    assert (
        genres.stack_genre_tables(spark, small_season, str(tmp_path)).count() == 4 * 3
    )
    assert spark.read.parquet(str(tmp_path / "genres_20193")).columns == [
        "period",
        "genre_",
    ]
    assert spark.read.parquet(str(tmp_path / "genres_20194")).columns == ["period"]


def test_reports_are_independent_and_idempotent(spark, small_season, tmp_path):
    out_dir = tmp_path / "out"
    single_report_summary = values(run_reports(spark, small_season, str(out_dir), [2]))
    assert single_report_summary == [(2, "pooled_leaderboard", 3, 16)]
    assert [folder.name for folder in out_dir.iterdir()] == ["pooled_leaderboard"]
    assert values(run_reports(spark, small_season, str(out_dir), [4, 2, 2])) == [
        *single_report_summary,
        (4, "genre_matrix", 4, 7),
    ]


def test_unknown_report_number_raises_before_writing_output(
    spark, small_season, tmp_path
):
    with pytest.raises(ValueError):
        run_reports(spark, small_season, str(tmp_path / "out"), [1, 5])
    assert not (tmp_path / "out").exists()
