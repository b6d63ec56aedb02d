"""Tests for response parsing. All malformed bodies are synthetic."""

import json

from reeltally.operators.audits import find_rejected_details
from reeltally.plans import ingest, loads
from reeltally.sources.charts import (
    ENTRY_COLUMNS,
    parse_chart_responses,
    get_chart_rejects,
    good_entries,
    get_first_n_entries,
)
from reeltally.sources.details import get_latest_genres, parse_detail_responses
from reeltally.sources.landing import LandingFolder
from reeltally.sources.schemas import CHART_PAYLOADS, DETAIL_PAYLOADS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_chart_body,
    make_chart_response,
    make_detail_body,
    make_detail_response,
    make_df,
    make_listing,
    values,
    write_tables,
)

VALID_BODY = make_chart_body(1, [make_listing("Winter's End")])

TRAILING_GARBAGE = [
    '],"x":[1',
    '],"closed":true} <html>junk',
    "]}",
    ',{"seal":"guess"}]}',
]
WRAPPER_INJECTION_BODIES = [
    *(VALID_BODY + suffix for suffix in TRAILING_GARBAGE),
    f'1],"bodies":[{{}},{VALID_BODY}',
]


def parse_chart_bodies(spark, *bodies):
    return parse_chart_responses(
        make_df(
            spark,
            [make_chart_response(n, body) for n, body in enumerate(bodies)],
            CHART_PAYLOADS,
        )
    )


def test_distinguishes_malformed_json_from_schema_mismatch(spark):
    malformed = [
        None,
        "",
        "  ",
        "<html>",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + "]",
        VALID_BODY + " x",
        VALID_BODY + VALID_BODY,
    ]
    malformed += [
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY.replace('"openDt"', "'openDt'"),
        VALID_BODY.replace('"900"', "NaN"),
    ]
    malformed += [
        make_chart_body(1, "none")[:-1],
        VALID_BODY.replace("Winter", "Win\tter"),
    ]
    malformed += WRAPPER_INJECTION_BODIES
    wrong_schema = [
        "null",
        "12",
        '"text"',
        "[]",
        f"[{VALID_BODY}]",
        "{}",
        '{"boxOfficeResult": 1}',
    ]
    wrong_schema += [
        make_chart_body(1, None),
        make_chart_body(1, "[]"),
        make_chart_body(1, make_listing("A")),
    ]
    expected = dict.fromkeys(malformed, "bad_json") | dict.fromkeys(
        wrong_schema, "no_list"
    )
    expected[make_chart_body(1, [], showRange="20190107~20190132")] = "bad_week"

    rejects_df = get_chart_rejects(
        parse_chart_bodies(
            spark, *expected, f"\n {VALID_BODY}\r\n", make_chart_body(1, [])
        )
    )
    assert dict(values(rejects_df, "raw_text", "reason")) == expected


def test_json_wrapper_injection_is_rejected_and_not_loaded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        chart_payloads=[
            make_chart_response(n, body)
            for n, body in enumerate(WRAPPER_INJECTION_BODIES)
        ],
        detail_payloads=[
            make_detail_response(n, "A", make_detail_body("SF") + suffix)
            for n, suffix in enumerate(TRAILING_GARBAGE)
        ],
    )
    assert values(ingest.rejected_detail_payloads(spark, data_dir), "reason") == [
        ("bad_json",)
    ] * len(TRAILING_GARBAGE)
    assert loads.load_quarter_totals(spark, data_dir).isEmpty()


def test_error_or_null_status_is_rejected_despite_valid_body(spark):
    responses = [
        make_chart_response(1, VALID_BODY, status=500),
        make_chart_response(2, VALID_BODY, status=None),
    ]
    parsed_df = parse_chart_responses(make_df(spark, responses, CHART_PAYLOADS))
    assert values(parsed_df, "batch_seq", "entry_pos", "reason") == [
        (1, 0, "bad_status"),
        (2, 0, "bad_status"),
    ]


def test_invalid_entries_keep_their_position_and_do_not_block_valid_entries(spark):
    non_numeric_listing = make_listing("B", "n/a", rank="3")
    parsed_df = parse_chart_bodies(
        spark,
        make_chart_body(
            1,
            [
                7,
                make_listing("A", 5),
                non_numeric_listing,
                None,
                make_listing("C", openDt=" "),
            ],
        ),
    )
    assert values(good_entries(parsed_df), "entry_pos", "title", "audience") == [
        (2, "A", 5),
        (5, "C", 10),
    ]
    rejects = values(get_chart_rejects(parsed_df), "entry_pos", "reason", "raw_text")
    assert [reject[:2] for reject in rejects] == [
        (1, "no_film"),
        (3, "bad_measure"),
        (4, "no_film"),
    ]
    assert json.loads(rejects[1][2]) == non_numeric_listing


def test_smaller_entry_limit_returns_prefix_of_larger_limit(spark):
    body = make_chart_body(
        1, [make_listing(f"Film {n}", "n/a") for n in range(20)], showRange="soon"
    )
    responses_df = make_df(spark, [make_chart_response(1, body)], CHART_PAYLOADS)
    all_entries = values(get_first_n_entries(responses_df, 200))
    assert len(all_entries) == 20
    assert values(get_first_n_entries(responses_df, 17)) == all_entries[:17]


def test_responses_round_trip_through_json_landing_folder(spark, tmp_path):
    responses_df = make_df(
        spark, make_edge_case_tables()["chart_payloads"], CHART_PAYLOADS
    )
    landing = LandingFolder(str(tmp_path))
    landing.land(responses_df)
    assert values(landing.read(spark, CHART_PAYLOADS)) == values(responses_df)
    expected = (
        good_entries(parse_chart_responses(responses_df))
        .select(ENTRY_COLUMNS)
        .distinct()
    )
    assert values(ingest.scan_weekly_charts(spark, landing)) == values(expected)


def test_load_quarantines_invalid_input_and_is_idempotent(spark, tmp_path):
    responses = [
        make_chart_response(1, VALID_BODY),
        make_chart_response(2, "<html>"),
        make_chart_response(2, "<html>"),
    ]
    data_dir = write_tables(tmp_path / "in", chart_payloads=responses)
    out_dir = tmp_path / "out"
    for _ in range(2):
        totals_df = loads.load_quarter_totals(spark, data_dir, str(out_dir))
        assert values(totals_df, "period", "title", "audience") == [
            (20191, "Winter's End", 10)
        ]
        assert values(spark.read.parquet(str(out_dir / "quarantine"))) == [
            (2, 0, 1, "bad_json", "<html>")
        ]
    assert (out_dir / "totals" / "period=20191").is_dir()


def test_genres_come_from_latest_valid_response_per_film(spark):
    rows = [
        make_detail_response(1, "A", make_detail_body("War")),
        make_detail_response(2, "A", make_detail_body("SF", None, "", "SF")),
        make_detail_response(3, "A", make_detail_body("Drama"), status=503),
        make_detail_response(4, "B", make_detail_body()),
        make_detail_response(
            5, "C", '{"movieInfoResult": {"movieInfo": {"genres": "Drama"}}}'
        ),
        make_detail_response(
            6,
            "D",
            '{"movieInfoResult": {"movieInfo": {"genres": ["War", {}, {"genreNm": "SF"}]}}}',
        ),
    ]
    responses_df = make_df(spark, rows, DETAIL_PAYLOADS)
    assert values(get_latest_genres(responses_df)) == [
        ("A", 2, ["SF", "", "SF"]),
        ("B", 4, []),
        ("D", 6, ["SF"]),
    ]
    rejects_df = find_rejected_details(parse_detail_responses(responses_df))
    assert values(rejects_df, "fetch_seq", "reason", "covered") == [
        (3, "bad_status", True),
        (5, "no_genres", False),
    ]
