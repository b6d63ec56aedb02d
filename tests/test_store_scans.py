"""Tests for the number of file scans per totals store run, and for correct totals on edge-case rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from reeltally.operators.arrivals import select_first_arrivals
from reeltally.operators.totals import compute_period_totals
from reeltally.sources.parquet import publish
from reeltally.sources.schemas import CHART_ENTRIES, STORED_TOTALS
from reeltally.stores import ledger
from reeltally.stores.ledger import RunPartitionedTable, create_weekly_ledger
from reeltally.stores.totals import BackfilledTotalsStore, LeaderboardStore, TotalsStore
from tests.support import (
    list_parquet_files,
    make_entry,
    make_df,
    make_totals_row,
    values,
)

LATE_ARRIVAL = {"fetched_at": datetime(2019, 11, 1)}


@pytest.fixture
def scans_of(spark, settings, monkeypatch):
    """Return a function that lists a folder's FileScan lines from the physical plans the test has executed."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan_lines = []

    def spy_on_action(cls, method_name):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plan_lines.extend(
                df._jdf.queryExecution().sparkPlan().toString().splitlines()
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_action(DataFrameWriter, "parquet")
    for method_name in ("collect", "count", "toArrow"):
        spy_on_action(type(spark.range(0)), method_name)
    return lambda folder: [
        line for line in plan_lines if "FileScan" in line and f"{folder}]" in line
    ]


@pytest.fixture
def batch(spark):
    return lambda *entries: make_df(spark, list(entries), CHART_ENTRIES)


def test_late_and_on_time_entries_are_scanned_with_partition_filters(
    spark, tmp_path, batch, scans_of
):
    store = BackfilledTotalsStore(spark, str(tmp_path))
    store.load(
        batch(make_entry(1, 1, 1, "A"), make_entry(2, 1, 1, "B", **LATE_ARRIVAL))
    )
    scans = scans_of(tmp_path / "weekly" / "run=0")
    assert len(scans) == 2
    assert all(
        "late#" in scan.partition("PartitionFilters: [")[2].partition("]")[0]
        for scan in scans
    )


def test_quarter_with_only_late_entries_is_not_rewritten(spark, tmp_path, batch):
    store = BackfilledTotalsStore(spark, str(tmp_path))
    store.load(batch(make_entry(1, 1, 1, "A", 1)))
    files_before = list_parquet_files(tmp_path / "totals")
    store.load(
        batch(make_entry(2, 1, 2, "A", 2, **LATE_ARRIVAL), make_entry(3, 1, 14, "A", 4))
    )
    assert (
        files_before
        and list_parquet_files(tmp_path / "totals" / "period=20191") == files_before
    )
    assert values(store.read(), "period", "audience") == [(20191, 1), (20192, 4)]


def test_on_time_and_backfill_routes_handle_edge_cases_and_empty_batches(
    spark, tmp_path, batch
):
    store = BackfilledTotalsStore(spark, str(tmp_path))
    duplicate_entry = make_entry(1, 1, 1, "", None)
    null_fetched_at_entry = make_entry(2, 1, 1, "A", fetched_at=None)
    store.load(batch())
    store.load(
        batch(
            duplicate_entry,
            duplicate_entry,
            null_fetched_at_entry,
            make_entry(3, 1, 1, None),
            make_entry(4, 1, 1, "B", week_start=None),
        )
    )
    store.load(
        batch(
            duplicate_entry,
            make_entry(5, 1, 1, "A"),
            make_entry(6, 1, 1, "C", 2, week_start=date(987, 1, 1)),
        )
    )
    store.load(batch())
    store.backfill()
    assert values(store.audience_by_route()) == [
        (9871, "C", 0, 2, 2, 1),
        (20191, "", 0, 0, 0, 0),
    ]


def test_deduplicates_against_runs_partitioned_by_week_only(spark, tmp_path, batch):
    store = BackfilledTotalsStore(spark, str(tmp_path))
    first_batch_df = batch(make_entry(1, 1, 1, "A", 1))
    store.load(first_batch_df)
    create_weekly_ledger(spark, store.weekly.path).record(
        select_first_arrivals(first_batch_df), 0
    )
    store.load(
        batch(make_entry(2, 1, 1, "A", 2), make_entry(3, 1, 1, "B", 4, **LATE_ARRIVAL))
    )
    store.load(batch(make_entry(4, 1, 1, "A", 8), make_entry(4, 2, 1, "B", 16)))
    store.backfill()
    assert values(store.audience_by_route()) == [
        (20191, "A", 1, 0, 1, 0),
        (20191, "B", 0, 4, 4, 1),
    ]


def test_large_batch_and_its_quarter_are_each_scanned_once(
    spark, tmp_path, batch, scans_of
):
    store = TotalsStore(spark, str(tmp_path))
    store.load(
        batch(
            make_entry(1, 1, 1, "A"),
            make_entry(1, 2, 1, "B"),
            *(make_entry(2, n, 14, f"Other {n}") for n in range(5000)),
        )
    )
    store.load(batch(*(make_entry(2 + n, 1, n, "A") for n in range(1, 6))))
    assert (
        len(scans_of(tmp_path / "weekly" / "run=1"))
        == len(scans_of(tmp_path / "totals"))
        == 1
    )
    assert values(store.read([20191]), "title", "audience") == [("A", 50), ("B", 10)]


def test_small_batch_scans_large_quarter_separately_for_matching_rows(
    spark, tmp_path, batch, scans_of
):
    store = TotalsStore(spark, str(tmp_path))
    store.load(batch(*(make_entry(1, n, 1, f"Film {n}") for n in range(100))))
    store.load(batch(make_entry(2, 1, 2, "Film 7")))
    assert len(scans_of(tmp_path / "totals")) == 2
    assert values(store.read(), "audience") == [(10,)] * 99 + [(20,)]


@pytest.mark.parametrize("batch_bytes", [0, 10**9])
def test_edge_case_totals_match_for_small_and_large_batches(
    spark, tmp_path, batch, monkeypatch, batch_bytes
):
    monkeypatch.setattr(RunPartitionedTable, "size", lambda *_: batch_bytes)
    blank_entry = make_entry(
        1,
        1,
        1,
        "",
        None,
        item_id=None,
        open_date=None,
        audience_cum=None,
        sales=None,
        screens=None,
    )
    first_entries = [
        blank_entry,
        blank_entry,
        make_entry(2, 1, 2, "A"),
        make_entry(3, 1, 14, None),
        make_entry(4, 1, 1, "B", week_start=None),
    ]
    second_entries = [
        blank_entry,
        make_entry(5, 1, 1, "A", -3, item_id=None),
        make_entry(6, 1, 1, "C", week_start=date(987, 1, 1)),
    ]
    store = TotalsStore(spark, str(tmp_path))
    for entries in (first_entries, [], second_entries):
        store.load(batch(*entries))
    expected_df = compute_period_totals(batch(*first_entries, *second_entries))
    assert values(store.read(), *expected_df.columns) == values(expected_df)


def test_large_batch_preserves_unmatched_seed_rows(spark, tmp_path, batch):
    store = TotalsStore(spark, str(tmp_path))
    store.seed(
        make_df(
            spark,
            [make_totals_row(20191, "A"), *[make_totals_row(20191, "Twice", None)] * 2],
            STORED_TOTALS,
        ).coalesce(1)
    )
    store.load(batch(*(make_entry(n, 1, n, "A") for n in range(1, 6))))
    assert values(store.read(), "title", "audience") == [
        ("A", 60),
        ("Twice", None),
        ("Twice", None),
    ]


@pytest.mark.parametrize("broadcast_limit, scans", [(100, [1, 2]), (0, [1, 3])])
def test_leaderboard_adds_no_extra_batch_scan(
    spark, tmp_path, batch, scans_of, monkeypatch, broadcast_limit, scans
):
    monkeypatch.setattr(ledger, "_MAX_BROADCAST_LOCATORS", broadcast_limit)
    store = LeaderboardStore(spark, str(tmp_path / "store"))
    batch_dirs = [tmp_path / "first", tmp_path / "second"]
    for batch_seq, batch_dir in enumerate(batch_dirs, 1):
        store.load(
            publish(batch(make_entry(batch_seq, 1, batch_seq, "A")), str(batch_dir))
        )
    assert [len(scans_of(batch_dir)) for batch_dir in batch_dirs] == scans
    assert values(store.leaderboard()) == [(20191, 1, "A", 20, "20")]


def test_leaderboard_is_published_only_for_quarters_in_batch(spark, tmp_path, batch):
    duplicate_entry = make_entry(1, 1, 1, "A", None)
    TotalsStore(spark, str(tmp_path)).load(
        batch(duplicate_entry, make_entry(2, 1, 14, "B"), make_entry(3, 1, 27, "C"))
    )
    store = LeaderboardStore(spark, str(tmp_path))
    store.load(batch())
    assert values(store.leaderboard()) == []
    store.load(
        batch(
            duplicate_entry,
            duplicate_entry,
            make_entry(4, 1, 15, None),
            make_entry(5, 1, 27, "C", week_start=None),
        )
    )
    assert values(store.leaderboard()) == [
        (20191, 1, "A", 0, "0"),
        (20192, 1, "B", 10, "10"),
    ]
