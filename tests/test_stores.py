from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from reeltally.operators import totals
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.totals import merge_totals, compute_period_totals
from reeltally.plans import loads
from reeltally.sources.files import SharedFolder
from reeltally.sources.parquet import PartitionedTable
from reeltally.sources.schemas import CHART_ENTRIES, DETAIL_PAYLOADS, FILM_CATALOG
from reeltally.stores import ledger
from reeltally.stores.genres import CatalogStore, FilmGenreStore
from reeltally.stores.runs import RunLog
from reeltally.stores.totals import (
    BackfilledTotalsStore,
    LeaderboardStore,
    ResponseTotalsStore,
    TotalsStore,
)
from tests.support import (
    make_chart_body,
    make_chart_response,
    list_parquet_files,
    make_detail_body,
    make_detail_response,
    make_entry,
    make_df,
    make_listing,
    make_totals_row,
    values,
    monday_of_week,
    write_tables,
)

FEED = [
    make_entry(1, 1, 2, "A", 1),
    make_entry(2, 1, 14, "A", 2),
    make_entry(3, 1, 15, "A", 4),
    make_entry(4, 1, 2, "A", 8),
    make_entry(4, 2, 2, "B", 16),
    make_entry(5, 1, 1, "A", 32, item_id="late but earliest"),
]
LATE_FETCHED_AT = datetime(2019, 11, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def stop(*_):
    raise SimulatedCrash


def stop_after_one_partition(*arguments, swap_in=PartitionedTable.swap_in):
    swap_in(*arguments)
    raise SimulatedCrash


def stop_with_a_partition_gone(*arguments, move=SharedFolder.move):
    move(*arguments)
    raise SimulatedCrash


@contextmanager
def stopping_in(owner, method, replacement=stop):
    with mock.patch.object(owner, method, replacement), pytest.raises(SimulatedCrash):
        yield


@pytest.mark.parametrize(
    "fault",
    [
        (RunLog, "mark_staged"),
        (PartitionedTable, "swap_in", stop_after_one_partition),
        (SharedFolder, "move", stop_with_a_partition_gone),
        (RunLog, "mark_finished"),
    ],
    ids=[
        "before staging",
        "between partitions",
        "inside a partition",
        "before finishing",
    ],
)
def test_crashed_run_recovers_from_storage(spark, tmp_path, fault):
    feed_df = make_df(spark, FEED, CHART_ENTRIES)
    root = str(tmp_path)
    TotalsStore(spark, root).load_next(feed_df, through=2)
    with stopping_in(*fault):
        TotalsStore(spark, root).load_next(feed_df, through=4)
    restarted_store = TotalsStore(spark, root)
    restarted_store.load_next(feed_df)
    expected_df = compute_period_totals(feed_df)
    assert values(restarted_store.read(), *expected_df.columns) == values(expected_df)


def test_incremental_load_skips_already_loaded_batches(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path))
    feed_df = make_df(spark, FEED, CHART_ENTRIES)
    store.load_next(feed_df)
    files_before = list_parquet_files(tmp_path)
    store.load_next(feed_df.withColumn("title", lit("Never read")))
    store.load_next(feed_df, through=2)
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_ledger_deduplicates_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(ledger, "_MAX_BROADCAST_LOCATORS", broadcast_limit)
    weekly_ledger = ledger.create_weekly_ledger(spark, str(tmp_path))
    weekly_ledger.record(select_first_arrivals(make_df(spark, FEED, CHART_ENTRIES)), 0)
    batch_rows = [
        make_entry(6, 1, 1, "A"),
        make_entry(6, 2, 1, "B"),
        make_entry(7, 1, 15, "A"),
        make_entry(8, 1, 2, "A", area_id=2),
    ]
    batch_df = make_df(spark, batch_rows, CHART_ENTRIES)
    assert values(
        weekly_ledger.unseen(batch_df, 1, batch_df), "batch_seq", "title"
    ) == [(6, "B"), (8, "A")]


def test_merge_is_idempotent_and_leaves_other_quarters_untouched(spark, tmp_path):
    seed_rows = [
        make_totals_row(20184, "Old"),
        make_totals_row(20191, "A", open_date=None),
        make_totals_row(20191, "B", last_week=monday_of_week(9)),
    ]
    seed_only_dir = write_tables(tmp_path / "quiet", stored_totals=seed_rows)
    with_entries_dir = write_tables(
        tmp_path / "busy", stored_totals=seed_rows, chart_entries=FEED
    )
    root = tmp_path / "store"
    loads.merge_quarter_totals(spark, seed_only_dir, str(root))
    untouched_files = list_parquet_files(root / "totals" / "period=20184")
    for _ in range(2):
        merged_df = loads.merge_quarter_totals(spark, with_entries_dir, str(root))
        assert values(
            merged_df,
            "period",
            "title",
            "item_id",
            "audience",
            "audience_cum",
            "action",
        ) == [
            (20184, "Old", "code of Old", 10, 500, "unchanged"),
            (20191, "A", "code of A", 43, 1001, "updated"),
            (20191, "B", "code of B", 26, 500, "updated"),
            (20192, "A", "code of A", 6, 1003, "inserted"),
        ]
    assert (
        untouched_files
        and list_parquet_files(root / "totals" / "period=20184") == untouched_files
    )


def test_backfill_between_crash_and_retry_loses_no_data(spark, tmp_path):
    store = BackfilledTotalsStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [
                make_entry(1, 1, 1, "A", 1),
                make_entry(2, 1, 2, "A", 2, fetched_at=LATE_FETCHED_AT),
            ],
            CHART_ENTRIES,
        )
    )
    next_batch_df = make_df(
        spark,
        [
            make_entry(3, 1, 3, "A", 4),
            make_entry(4, 1, 4, "A", 8, fetched_at=LATE_FETCHED_AT),
        ],
        CHART_ENTRIES,
    )
    with stopping_in(RunLog, "mark_staged"):
        store.load(next_batch_df)
    store.backfill()
    assert values(store.audience_by_route()) == [(20191, "A", 1, 2, 3, 1)]
    store.load(next_batch_df)
    store.backfill()
    assert values(store.audience_by_route()) == [(20191, "A", 5, 10, 15, 2)]


def test_replay_publishes_leaderboard_missing_after_crash(spark, tmp_path):
    feed_df = make_df(spark, FEED, CHART_ENTRIES)
    TotalsStore(spark, str(tmp_path)).load(feed_df)
    store = LeaderboardStore(spark, str(tmp_path), k=1)
    store.load(feed_df)
    assert values(store.leaderboard()) == [
        (20191, 1, "A", 33, "33"),
        (20192, 1, "A", 6, "6"),
    ]


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_ledger_lookup_prunes_partitions_to_batch_weeks(spark, tmp_path):
    weekly_ledger = ledger.create_weekly_ledger(spark, str(tmp_path))
    for run_id, week_numbers in enumerate([(1, 2, 3, 10), (22, 23, 24)]):
        weekly_ledger.record(
            select_first_arrivals(
                make_df(
                    spark,
                    [make_entry(n, 1, n, "A") for n in week_numbers],
                    CHART_ENTRIES,
                )
            ),
            run_id,
        )
    batch_df = make_df(
        spark,
        [
            make_entry(30, 1, 24, "A"),
            make_entry(30, 2, 24, "B"),
            make_entry(31, 1, 2, "A"),
        ],
        CHART_ENTRIES,
    )
    unseen_df = weekly_ledger.unseen(batch_df, 2, batch_df)
    assert values(unseen_df, "title") == [("B",)]
    assert {file.split("/")[-2] for file in unseen_df.inputFiles()} == {
        f"week_start={monday_of_week(n)}" for n in (2, 24)
    }


def test_staged_files_are_published_without_rewriting(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path))
    feed_df = make_df(spark, FEED, CHART_ENTRIES)
    store.load_next(feed_df, through=1)
    with stopping_in(PartitionedTable, "swap_in"):
        store.load_next(feed_df)
    staged_inodes = {
        file.stat().st_ino for file in list_parquet_files(tmp_path / "staging")
    }
    store.totals.begin()
    assert (
        staged_inodes
        and {file.stat().st_ino for file in list_parquet_files(tmp_path / "totals")}
        == staged_inodes
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_result_is_same_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(totals, "_MAX_BROADCAST_TITLES", broadcast_limit)
    current_df = compute_period_totals(
        make_df(
            spark,
            [make_entry(1, 1, 1, "A", 1), make_entry(1, 2, 1, "B", 2)],
            CHART_ENTRIES,
        )
    )
    batch_df = select_first_arrivals(
        make_df(
            spark,
            [make_entry(2, 1, 2, "B", 4), make_entry(2, 2, 2, "C", 8)],
            CHART_ENTRIES,
        )
    )
    merged_df = merge_totals(current_df, batch_df)
    assert values(merged_df, "title", "audience", "entries") == [
        ("A", 1, 1),
        ("B", 6, 2),
        ("C", 8, 1),
    ]


def test_upserts_responses_and_appends_to_quarantine(spark, tmp_path):
    first_responses = [
        make_chart_response(
            1, make_chart_body(3, [make_listing("A", "1"), make_listing("B", "n/a")])
        )
    ]
    second_responses = [
        make_chart_response(
            2, make_chart_body(3, [make_listing("A", "2"), make_listing("B", "4")])
        ),
        make_chart_response(3, None),
    ]
    seed_rows = [make_totals_row(20184, "Old"), make_totals_row(20191, "A")]
    root = tmp_path / "store"

    def upsert(dir_name, **tables):
        return loads.upsert_chart_responses(
            spark, write_tables(tmp_path / dir_name, **tables), str(root), instalments=1
        )

    upsert("first", stored_totals=seed_rows, chart_payloads=first_responses)
    untouched_files = list_parquet_files(root / "totals" / "period=20184")
    for dir_name, responses in (
        ("second", second_responses),
        ("again", first_responses + second_responses),
    ):
        merged_df = upsert(dir_name, chart_payloads=responses)
        assert values(merged_df, "period", "title", "audience") == [
            (20184, "Old", 10),
            (20191, "A", 11),
            (20191, "B", 4),
        ]
        quarantine_df = ResponseTotalsStore(spark, str(root)).quarantine()
        assert values(quarantine_df, "batch_seq", "entry_pos", "reason") == [
            (1, 2, "bad_measure"),
            (3, 0, "bad_json"),
        ]
    assert (
        untouched_files
        and list_parquet_files(root / "totals" / "period=20184") == untouched_files
    )


def test_catalog_refresh_writes_only_changed_films(spark, tmp_path):
    catalog = [{"item_id": str(n), "genres": ["Drama"]} for n in range(40)]
    CatalogStore(spark, str(tmp_path)).seed(make_df(spark, catalog, FILM_CATALOG))
    seed_files = list_parquet_files(tmp_path)
    reopened_store = CatalogStore(spark, str(tmp_path))
    responses_df = make_df(
        spark, [make_detail_response(1, "7", make_detail_body())], DETAIL_PAYLOADS
    )
    for action in ("updated", "unchanged"):
        reopened_store.refresh(responses_df)
        expected = [
            ("7", [], action) if n == 7 else (str(n), ["Drama"], "unchanged")
            for n in range(40)
        ]
        assert values(reopened_store.read()) == sorted(expected)
    assert (
        seed_files <= list_parquet_files(tmp_path)
        and count_parquet_rows(list_parquet_files(tmp_path) - seed_files) == 1
    )


def test_film_genre_store_writes_incrementally_and_compacts_periodically(
    spark, tmp_path
):
    def make_responses_df(first_seq, num_films, genre):
        rows = [
            make_detail_response(first_seq + n, f"{n:03d}", make_detail_body(genre))
            for n in range(num_films)
        ]
        return make_df(spark, rows, DETAIL_PAYLOADS)

    store = FilmGenreStore(spark, str(tmp_path), fold_every=3)
    store.load(make_responses_df(0, 500, "Drama"))
    files_before = list_parquet_files(tmp_path)
    small_batch_df = make_responses_df(1000, 30, "SF")
    with stopping_in(RunLog, "mark_finished"):
        store.load(small_batch_df)
    store.load(small_batch_df)
    assert count_parquet_rows(list_parquet_files(tmp_path) - files_before) == 2 * 30

    expected = [
        (f"{n:03d}", 1000 + n, ["SF"], 2) if n < 30 else (f"{n:03d}", n, ["Drama"], 1)
        for n in range(500)
    ]
    assert values(store.read()) == expected
    store.load(small_batch_df)
    assert values(store.read()) == expected
    assert all("/folded/run=2/" in file for file in store.read().inputFiles())
