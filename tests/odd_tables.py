"""Small synthetic input tables with a higher rate of edge cases than any real feed."""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    make_chart_body,
    make_chart_response,
    make_detail_body,
    make_detail_response,
    make_entry,
    make_listing,
    make_totals_row,
    monday_of_week,
)

TITLES = [
    "Velomira's Paper Comet",
    "Tide",
    "tide",
    "Tide ",
    "",
    "Café",
    "Café",
    "나무",
    "Ａ wide",
    "🌙 Moon",
    'Say "when"\\',
    "Two\nlines\tand a tab",
    "100%_sure",
    "Long " * 300,
]
CODES = [
    "101",
    "102",
    "103",
    "2019A001",
    "2019a001",
    "0101",
    "",
    *map(str, range(200, 212)),
]
GENRES = [
    "Drama",
    "DRAMA",
    "Drama ",
    "SF",
    "Action",
    "",
    None,
    "period",
    "Misc. (Other)",
    "a`b",
    "실험",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "chart_entries": _with_duplicates(rng, _random_entries(rng)),
        "chart_payloads": _with_duplicates(
            rng, [_random_chart_response(rng, 1000 + 3 * n) for n in range(120)]
        ),
        "detail_payloads": _with_duplicates(
            rng, [_random_detail_response(rng, 5 * n) for n in range(60)]
        ),
        "film_catalog": [
            {
                "item_id": code,
                "genres": _maybe_null(rng, rng.choices(GENRES, k=rng.randrange(5))),
            }
            for code in CODES[2:]
        ],
        "stored_totals": _random_stored_totals(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_entries(rng: random.Random) -> list[dict]:
    rows = []
    for batch_seq in range(-20, 400, 3):
        week_number = rng.choice([1, 2, 3, 13, 14, 15, 26, 40, 52, 53, 54, 55])
        area_id = rng.randrange(3)
        fetched_at = datetime.combine(
            monday_of_week(week_number) + timedelta(rng.choice([-1, 7, 20, 21, 90])),
            time(23, 59),
        )
        for entry_pos in range(1, rng.randrange(2, 9)):
            fields = {
                "week_start": monday_of_week(week_number)
                + timedelta(rng.choice([0] * 12 + [-3, 4])),
                "item_id": rng.choice(CODES),
                "title": rng.choice(TITLES),
                "open_date": rng.choice([date(2018, 12, 19), date(1961, 5, 1)]),
                "audience": rng.choice([-1200, 0, 5, 5, 1200, 2**40]),
                "audience_cum": rng.randrange(100),
                "sales": rng.choice([-7, 0, 900, 900, 2**41]),
                "screens": rng.choice([0, 2, 2, 9]),
            }
            fields = {name: _maybe_null(rng, value) for name, value in fields.items()}
            rows.append(
                make_entry(
                    batch_seq,
                    entry_pos,
                    week_number,
                    area_id=area_id,
                    fetched_at=fetched_at,
                    **fields,
                )
            )
    return rows


def _random_listing(rng: random.Random):
    if rng.random() < 0.04:
        return rng.choice([None, 7, "text", [], {}])
    measures = [
        "12",
        "12",
        "3000",
        45,
        -8,
        "+7",
        " 9 ",
        "007",
        "n/a",
        "1,234",
        12.5,
        12.0,
        "9" * 21,
        None,
        "\t5",
    ]
    dates = ["2018-12-19", "1961-05-01", " ", "2019-02-30", "2019-3-7", None]
    return make_listing(
        _maybe_null(rng, rng.choice(TITLES)),
        rng.choice(measures),
        movieCd=_maybe_null(rng, rng.choice(CODES)),
        openDt=rng.choice(dates),
        audiAcc=rng.randrange(100),
        rank={"nested": [1, 2]},
    )


def _maybe_corrupt(
    rng: random.Random, body: str, wrong_schema_bodies: list[str]
) -> str | None:
    if rng.random() < 0.7:
        return json.dumps(
            json.loads(body),
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
    invalid_bodies = [
        None,
        "",
        " ",
        body[:-1],
        body + "}",
        body + body,
        "<html>",
        "null",
        "[]",
        '{"fault": {}}',
    ]
    return rng.choice(invalid_bodies + wrong_schema_bodies)


def _random_chart_response(rng: random.Random, batch_seq: int) -> dict:
    week_number = rng.choice([1, 2, 13, 14, 40])
    listings = [_random_listing(rng) for _ in range(rng.choice([0, 3, 6, 6, 20]))]
    invalid_date_ranges = [None, "20190107", "20190230~20190308", "20190107~20191399"]
    wrong_schema_bodies = [
        make_chart_body(1, None),
        make_chart_body(1, "none"),
        make_chart_body(1, make_listing("Tide")),
    ]
    wrong_schema_bodies += [
        make_chart_body(1, listings, showRange=date_range)
        for date_range in invalid_date_ranges
    ]
    return make_chart_response(
        batch_seq,
        _maybe_corrupt(
            rng, make_chart_body(week_number, listings), wrong_schema_bodies
        ),
        area_id=rng.randrange(1, 4),
        request_date=rng.choice(
            [date(2019, 1, 8), date(2019, 1, 31), date(2019, 4, 1)]
        ),
        status=rng.choice([200] * 10 + [500, None]),
    )


def _random_detail_response(rng: random.Random, fetch_seq: int) -> dict:
    wrong_schema_bodies = [
        '{"movieInfoResult": {"movieInfo": null}}',
        '{"movieInfoResult": {"movieInfo": {"genres": "SF"}}}',
    ]
    body = _maybe_corrupt(
        rng,
        make_detail_body(*rng.choices(GENRES, k=rng.randrange(5))),
        wrong_schema_bodies,
    )
    return make_detail_response(
        fetch_seq, rng.choice(CODES), body, rng.choice([200] * 8 + [503, None])
    )


def _random_stored_totals(rng: random.Random) -> list[dict]:
    rows = [
        make_totals_row(20171, "Alone"),
        *(make_totals_row(20172, f"Flat {n}", screens=n) for n in range(3)),
    ]
    rows += [
        make_totals_row(
            20183, f"Straight {n}", n, sales=7 * n * n + 1, screens=3 * n * n
        )
        for n in range(35)
    ]
    for period in (20191, 20192):
        for title in [*TITLES[period % 2 :], *(f"Filler {n}" for n in range(25))]:
            sales = rng.choice([0, 900, 5 * 10**9, rng.randrange(10**7)])
            rows.append(
                make_totals_row(
                    period,
                    title,
                    rng.choice([-1200, 0, 5, 1234567]),
                    item_id=rng.choice(CODES),
                    open_date=rng.choice([date(2018, 12, 19), date(1961, 5, 1), None]),
                    sales=sales,
                    screens=900 if title == "Tide" else rng.randrange(4),
                    last_week=monday_of_week(rng.choice([1, 2, 13, 15, 26])),
                )
            )
    return rows
