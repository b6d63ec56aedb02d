import json
import uuid

import pytest

from reeltally.cli import JOBS, main
from reeltally.operators.totals import TOTALS_COLUMNS
from reeltally.plans.loads import load_quarter_totals
from tests.support import (
    make_chart_body,
    make_chart_response,
    make_detail_body,
    make_detail_response,
    make_entry,
    make_listing,
    make_totals_row,
    values,
    write_tables,
)


@pytest.fixture
def tables(tmp_path):
    totals = [
        make_totals_row(20191, "Alpha", 1500),
        make_totals_row(20191, "Beta", 3),
        make_totals_row(20192, "Gamma"),
    ]
    return write_tables(
        tmp_path / "in",
        stored_totals=totals,
        chart_entries=[make_entry(1, 1, 2, "Alpha")],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_prints_report_to_stdout(tables, capsys):
    main(["quarter_leaderboard", "--data-dir", tables, "--k", "1"])
    stdout = capsys.readouterr().out
    assert "1,500" in stdout and "Beta" not in stdout


def test_dates_are_parsed_and_results_saved(spark, tables, tmp_path):
    save_path = str(tmp_path / "plan")
    main(
        [
            "chart_request_plan",
            "--data-dir",
            tables,
            "--start",
            "2019-01-02",
            "--end",
            "2019-01-15",
            "--save",
            save_path,
        ]
    )
    assert values(spark.read.parquet(save_path), "date_key", "answered") == [
        ("20190108", True),
        ("20190115", False),
    ]


def test_reports_are_selected_by_number(tables, tmp_path):
    out_dir = tmp_path / "out"
    main(
        [
            "run_reports",
            "--data-dir",
            tables,
            "--out-dir",
            str(out_dir),
            "--numbers",
            "1",
            "3",
        ]
    )
    assert {folder.name for folder in out_dir.iterdir()} == {
        "quarter_leaderboard",
        "sales_screens_report",
    }


@pytest.mark.parametrize(
    "job, option",
    [("resume_quarter_load", "--out-dir"), ("reload_one_quarter", "--period")],
)
def test_missing_required_option_exits_with_error(tables, capsys, job, option):
    with pytest.raises(SystemExit):
        main([job, "--data-dir", tables])
    assert option in capsys.readouterr().err.partition("required:")[2]


def test_reports_read_incremental_upserts_and_refreshed_catalog(spark, tmp_path):
    first_batch = [
        make_chart_response(
            1, make_chart_body(1, [make_listing("A", "1"), make_listing("B", "2")])
        )
    ]
    redelivery = make_chart_response(2, make_chart_body(1, [make_listing("A", "50")]))
    second_batch = [
        redelivery,
        make_chart_response(3, make_chart_body(2, [make_listing("A", "4")])),
    ]
    details = [make_detail_response(1, "code of A", make_detail_body("SF"))]
    totals_dir, catalog_dir, reports_dir = (
        str(tmp_path / name) for name in ("totals", "catalog", "reports")
    )
    for batch_index, responses in enumerate((first_batch, second_batch)):
        data_dir = write_tables(
            tmp_path / str(batch_index),
            chart_payloads=responses,
            detail_payloads=details,
        )
        main(
            [
                "upsert_chart_responses",
                "--data-dir",
                data_dir,
                "--out-dir",
                totals_dir,
                "--instalments",
                "1",
            ]
        )
    main(["refresh_film_catalog", "--data-dir", data_dir, "--out-dir", catalog_dir])
    store_args = ["--totals-dir", totals_dir, "--catalog-dir", catalog_dir]
    main(
        [
            "run_reports",
            "--data-dir",
            write_tables(tmp_path / "none"),
            "--out-dir",
            reports_dir,
            *store_args,
        ]
    )

    full_load_df = load_quarter_totals(
        spark, write_tables(tmp_path / "all", chart_payloads=first_batch + second_batch)
    )
    assert values(
        spark.read.parquet(f"{totals_dir}/totals"), *TOTALS_COLUMNS
    ) == values(full_load_df)
    assert values(
        spark.read.parquet(f"{reports_dir}/quarter_leaderboard"), "pos", "audience"
    ) == [(1, 5), (2, 2)]
    assert values(
        spark.read.parquet(f"{reports_dir}/genre_matrix"), "period", "genre_S%46"
    ) == [(20191, 1)]
