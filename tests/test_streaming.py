"""Tests for the streaming jobs. Each call to a job restarts it from its checkpoint."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from reeltally.operators.totals import TOTALS_COLUMNS, compute_period_totals
from reeltally.sources.landing import LandingFolder
from reeltally.sources.schemas import CHART_ENTRIES, CHART_PAYLOADS, DETAIL_PAYLOADS
from reeltally.stores.feed import ResponseStore
from reeltally.stores.totals import TotalsStore
from reeltally.stores.weeks import ClosedWeekStore
from reeltally.streaming import charts, genres, weeks
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_chart_body,
    make_chart_response,
    make_detail_body,
    make_detail_response,
    make_entry,
    make_df,
    make_listing,
    values,
    monday_of_week,
    write_tables,
)

LAST_ON_TIME_FOR_WEEK_1 = datetime(2019, 1, 20, 23, 59, 59)
FIRST_LATE_FOR_WEEK_1 = datetime(2019, 1, 21)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a landing file, runs a job on the new data and returns its output table."""
    landing = LandingFolder(str(tmp_path / "landing"))

    def land_and_run(job, rows, schema=CHART_ENTRIES, **options):
        landing.land(make_df(spark, rows, schema).coalesce(1))
        return job(spark, landing, str(tmp_path / "out"), **options)

    return land_and_run


def test_streamed_totals_match_batch_load_after_micro_batch_replay(spark, deliver):
    rows = make_edge_case_tables()["chart_entries"]
    original_load = TotalsStore.load

    def load_then_fail(store, batch_df):
        original_load(store, batch_df)
        raise RuntimeError("stopped before the stream saved its progress")

    deliver(
        charts.stream_quarter_totals, [row for row in rows if row["batch_seq"] < 100]
    )
    with mock.patch.object(TotalsStore, "load", load_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deliver(
            charts.stream_quarter_totals,
            [row for row in rows if 100 <= row["batch_seq"] < 250],
        )
    streamed_df = deliver(
        charts.stream_quarter_totals, [row for row in rows if row["batch_seq"] >= 250]
    )
    assert values(streamed_df) == values(
        compute_period_totals(make_df(spark, rows, CHART_ENTRIES)), *TOTALS_COLUMNS
    )


def test_backlog_can_be_processed_one_file_per_micro_batch(spark, tmp_path):
    landing = LandingFolder(str(tmp_path / "landing"), "parquet", files_per_batch=1)
    for batch_seq in (1, 2):
        landing.land(
            make_df(
                spark, [make_entry(batch_seq, 1, batch_seq, "A")], CHART_ENTRIES
            ).coalesce(1)
        )
    assert values(
        charts.stream_quarter_totals(spark, landing, str(tmp_path)), "audience"
    ) == [(20,)]
    assert TotalsStore(spark, str(tmp_path)).totals.log.next_run() == 2


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    landing = LandingFolder(str(tmp_path / "landing"))
    store = TotalsStore(spark, str(tmp_path))
    (tmp_path / "landing").mkdir()
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            charts.stream_quarter_totals, spark, landing, str(tmp_path), "1 second"
        )
        try:
            for batch_seq in (1, 2):
                landing.land(
                    make_df(
                        spark, [make_entry(batch_seq, 1, batch_seq, "A")], CHART_ENTRIES
                    ).coalesce(1)
                )
                deadline = time.monotonic() + 300
                while not (
                    tmp_path / "progress" / "commits" / str(batch_seq - 1)
                ).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                assert values(store.read(), "audience") == [(10 * batch_seq,)]
        finally:
            for query in spark.streams.active:
                query.stop()
        assert values(future.result(), "audience") == [(20,)]


def test_ingest_stores_each_response_once(spark, deliver, tmp_path):
    mixed_response = make_chart_response(
        1,
        make_chart_body(
            2, [make_listing(None), make_listing("A", "7"), make_listing("B", "n/a")]
        ),
    )
    failed_response = make_chart_response(
        2, make_chart_body(2, [make_listing("A")]), status=500
    )
    deliver(
        charts.stream_chart_ingest,
        [mixed_response, mixed_response, failed_response],
        CHART_PAYLOADS,
    )
    second_batch = [
        failed_response,
        mixed_response,
        make_chart_response(3, make_chart_body(3, [])),
        mixed_response | {"batch_seq": 4},
    ]
    assert values(
        deliver(charts.stream_chart_ingest, second_batch, CHART_PAYLOADS)
    ) == [
        (1, True, monday_of_week(2), 1, 2, 7),
        (2, False, None, 0, 0, 0),
        (3, True, monday_of_week(3), 0, 0, 0),
        (4, True, monday_of_week(2), 1, 2, 7),
    ]
    store = ResponseStore(spark, str(tmp_path / "out"))
    assert values(store.entries(), "batch_seq", "entry_pos", "audience") == [
        (1, 2, 7),
        (4, 2, 7),
    ]
    quarantine_df = store.quarantine().filter("batch_seq < 4")
    assert values(quarantine_df, "batch_seq", "reason") == [
        (1, "bad_measure"),
        (1, "no_film"),
        (2, "bad_status"),
    ]


def test_duplicates_and_late_entries_are_dropped_across_restarts(deliver):
    deliver(
        charts.stream_drop_repeats,
        [
            make_entry(1, 2, 1, "A", 1),
            make_entry(1, 1, 1, "A", None),
            make_entry(2, 1, 30, "A", 2),
        ],
    )
    second_batch = [
        make_entry(3, 1, 1, "A", 3),
        make_entry(4, 1, 1, "B", 4, fetched_at=FIRST_LATE_FOR_WEEK_1),
        make_entry(5, 1, 1, "B", 5, fetched_at=LAST_ON_TIME_FOR_WEEK_1),
        make_entry(6, 1, 1, None),
    ]
    assert values(
        deliver(charts.stream_drop_repeats, second_batch), "batch_seq", "audience"
    ) == [(1, None), (2, 2), (5, 5)]


def test_late_entries_are_deferred_to_backfill_and_counted_once(
    spark, deliver, tmp_path
):
    late_arrival = {"fetched_at": FIRST_LATE_FOR_WEEK_1}
    deliver(
        charts.stream_on_time_totals,
        [make_entry(1, 1, 1, "A", 1), make_entry(2, 1, 1, "B", 2, **late_arrival)],
    )
    streamed_df = deliver(
        charts.stream_on_time_totals,
        [make_entry(3, 1, 1, "A", 4, **late_arrival), make_entry(4, 1, 1, "B", 8)],
    )
    assert values(streamed_df) == [(20191, "A", 1, 0, 1, 0)]
    assert values(spark.read.parquet(str(tmp_path / "out" / "late")), "batch_seq") == [
        (2,)
    ]
    for _ in range(2):
        backfilled_df = charts.backfill_late_weeks(spark, str(tmp_path / "out"))
        assert values(backfilled_df) == [
            (20191, "A", 1, 0, 1, 0),
            (20191, "B", 0, 2, 2, 1),
        ]


def test_negative_audience_promotes_another_title_to_leaderboard(deliver):
    first_batch = [
        make_entry(1, 1, 1, "A", 3000),
        make_entry(1, 2, 1, "B", 2000),
        make_entry(2, 1, 14, "C", 5),
    ]
    assert values(deliver(charts.stream_leaderboard, first_batch, k=1), "title") == [
        ("A",),
        ("C",),
    ]
    leaderboard_df = deliver(
        charts.stream_leaderboard, [make_entry(3, 1, 2, "A", -1500)], k=1
    )
    assert values(leaderboard_df) == [
        (20191, 1, "B", 2000, "2,000"),
        (20192, 1, "C", 5, "5"),
    ]


def test_genre_counts_include_each_film_once_per_quarter(deliver, tmp_path):
    catalog = [
        {"item_id": "code of A", "genres": ["SF", None, "SF"]},
        {"item_id": "code of B", "genres": ["SF", ""]},
    ]
    data_dir = write_tables(tmp_path / "in", film_catalog=catalog)
    deliver(
        genres.stream_genre_counts,
        [make_entry(9, 1, 1, "A"), make_entry(9, 2, 1, "Unknown")],
        data_dir=data_dir,
    )
    second_batch = [
        make_entry(1, 1, 2, "A"),
        make_entry(1, 2, 2, "B"),
        make_entry(2, 1, 14, "A"),
    ]
    counts_df = deliver(genres.stream_genre_counts, second_batch, data_dir=data_dir)
    assert values(counts_df) == [(20191, "", 1), (20191, "SF", 3), (20192, "SF", 2)]


def test_stale_or_failed_response_does_not_overwrite_latest(deliver):
    latest_response = make_detail_response(5, "A", make_detail_body("SF"))
    deliver(
        genres.stream_film_genres,
        [latest_response, make_detail_response(6, "B", make_detail_body("War"))],
        DETAIL_PAYLOADS,
    )
    second_batch = [
        latest_response,
        make_detail_response(1, "A", make_detail_body("Drama")),
        make_detail_response(7, "A", None),
        make_detail_response(8, "B", make_detail_body()),
    ]
    assert values(
        deliver(genres.stream_film_genres, second_batch, DETAIL_PAYLOADS)
    ) == [("A", 5, ["SF"], 2), ("B", 8, [], 2)]


def test_week_is_published_once_and_only_after_it_closes(deliver):
    misdated_entry = make_entry(3, 1, 50, "A", fetched_at=LAST_ON_TIME_FOR_WEEK_1)
    assert deliver(
        weeks.stream_closed_weeks,
        [make_entry(1, 1, 1, "A", 1), make_entry(2, 1, 2, "A", 2), misdated_entry],
    ).isEmpty()
    on_time_arrival = {"fetched_at": LAST_ON_TIME_FOR_WEEK_1}
    second_batch = [
        make_entry(4, 1, 1, "A", 4, **on_time_arrival),
        make_entry(5, 1, 1, "A", 8, area_id=2, **on_time_arrival),
        make_entry(6, 1, 1, "A", 16, area_id=3, fetched_at=FIRST_LATE_FOR_WEEK_1),
        make_entry(7, 1, 4, "A"),
    ]
    assert values(
        deliver(weeks.stream_closed_weeks, second_batch), "week_start", "audience"
    ) == [(monday_of_week(1), 9)]
    closed_df = deliver(weeks.stream_closed_weeks, [make_entry(8, 1, 5, "A")])
    assert values(closed_df, "week_start", "audience", "areas") == [
        (monday_of_week(1), 9, 2),
        (monday_of_week(2), 2, 1),
    ]


def test_early_arriving_entry_is_counted_when_its_week_closes(deliver):
    early_arrival = {"fetched_at": LAST_ON_TIME_FOR_WEEK_1}
    first_batch = [
        make_entry(1, 1, 1, "A", 1),
        make_entry(2, 1, 7, "A", 10, **early_arrival),
        make_entry(3, 1, 30, "A", 100, **early_arrival),
    ]
    assert deliver(weeks.stream_closed_weeks, first_batch).isEmpty()
    closed_df = deliver(weeks.stream_closed_weeks, [make_entry(4, 1, 10, "A", 1000)])
    assert values(closed_df, "week_start", "audience") == [
        (monday_of_week(1), 1),
        (monday_of_week(7), 10),
    ]
    closed_df = deliver(weeks.stream_closed_weeks, [make_entry(5, 1, 40, "A")])
    assert values(closed_df, "week_start", "audience") == [
        (monday_of_week(1), 1),
        (monday_of_week(7), 10),
        (monday_of_week(10), 1000),
        (monday_of_week(30), 100),
    ]


@pytest.mark.parametrize(
    "files_per_batch, corrections", [(None, []), (1, [(10,), (100,)])]
)
def test_far_future_entry_does_not_cause_other_entries_to_be_dropped(
    spark, tmp_path, files_per_batch, corrections
):
    landing = LandingFolder(str(tmp_path / "landing"), files_per_batch=files_per_batch)
    rows_per_file = [
        [make_entry(1, 1, 1, "A", 1), make_entry(2, 1, 40, "A", 1000, area_id=9)],
        [
            make_entry(3, 1, 1, "A", 10, area_id=2),
            make_entry(4, 1, 2, "A", 100),
            make_entry(5, 1, 1, "A", 7),
        ],
    ]
    for rows in rows_per_file:
        landing.land(make_df(spark, rows, CHART_ENTRIES).coalesce(1))
    closed_df = weeks.stream_closed_weeks(spark, landing, str(tmp_path))
    assert values(closed_df, "week_start", "audience", "areas") == [
        (monday_of_week(1), 11, 2),
        (monday_of_week(2), 100, 1),
    ]
    published_df = ClosedWeekStore(spark, str(tmp_path)).publications()
    assert values(published_df.filter("is_correction"), "audience") == corrections
