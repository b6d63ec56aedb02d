"""Jobs that run the four standard reports, selected by report number."""

import fnmatch
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reeltally.functions.numbers import sum_or_zero
from reeltally.operators.combine import union_by_name
from reeltally.operators.leaderboards import period_leaderboard, pooled_leaderboard
from reeltally.operators.matrix import (
    COLUMN_PREFIX,
    films_by_genre,
    unpivot_genre_matrix,
)
from reeltally.operators.regression import sales_screens_report
from reeltally.plans.genres import refresh_film_catalog
from reeltally.plans.loads import upsert_chart_responses
from reeltally.session import run_concurrently
from reeltally.sources import inputs
from reeltally.sources.details import get_latest_genres
from reeltally.sources.parquet import publish
from reeltally.sources.scratch import resolve_output_dir
from reeltally.stores.genres import CatalogStore


class Report(NamedTuple):
    """A report definition.

    ``build`` takes the totals and the film genres. ``totalled`` is a glob pattern for the columns that are
    summed into the report's control total.
    """

    name: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    totalled: str


GENRE_REPORT = 4
REPORTS = {
    1: Report(
        "quarter_leaderboard",
        lambda totals_df, _: period_leaderboard(totals_df),
        "audience",
    ),
    2: Report(
        "pooled_leaderboard",
        lambda totals_df, _: pooled_leaderboard(totals_df),
        "audience",
    ),
    3: Report(
        "sales_screens_report",
        lambda totals_df, _: sales_screens_report(totals_df),
        "screens",
    ),
    GENRE_REPORT: Report("genre_matrix", films_by_genre, f"{COLUMN_PREFIX}*"),
}


def run_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    numbers: Sequence[int] = tuple(REPORTS),
    totals_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Run the selected reports and write each to ``<out_dir>/<name>``, overwriting any previous output.

    Report 1 is the top ten per quarter, 2 the top ten of all quarters pooled, 3 sales against screens and 4 the
    genre matrix. If any number is unknown, no report runs. Returns the row count and control total of each report.

    ``totals_dir`` and ``catalog_dir`` are the output directories of a load and a catalog refresh. If omitted,
    the stored totals and the detail responses in ``data_dir`` are used.
    """
    if not numbers or not set(numbers) <= REPORTS.keys():
        raise ValueError(f"Choose reports among {list(REPORTS)}, not {list(numbers)}")
    films = (
        _read_film_genres(spark, data_dir, catalog_dir)
        if GENRE_REPORT in numbers
        else None
    )
    report_dfs = _write_reports(
        inputs.stored_totals(spark, data_dir, totals_dir),
        films,
        out_dir,
        sorted(set(numbers)),
    )
    return union_by_name(
        [_compute_control_total(number, df) for number, df in report_dfs.items()]
    )


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    totals_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Upsert chart and detail responses into the totals and the catalog, then run all four reports on the result.

    Reports are written to ``<out_dir>/<name>``. The two stores default to ``<out_dir>/totals_store`` and
    ``<out_dir>/catalog_store``. Returns the union of all report rows, with the genre matrix unpivoted.
    A missing ``period`` or ``pos`` is filled with 0, and a missing ``genre`` with an empty string.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    load_jobs = [
        partial(
            upsert_chart_responses,
            out_dir=totals_dir or f"{out_dir}/totals_store",
            instalments=1,
        ),
        partial(
            refresh_film_catalog, out_dir=catalog_dir or f"{out_dir}/catalog_store"
        ),
    ]
    totals_df, films = run_concurrently(
        spark, lambda job: job(spark, data_dir), load_jobs
    )
    report_dfs = _write_reports(totals_df, films, out_dir, list(REPORTS))
    report_dfs[GENRE_REPORT] = unpivot_genre_matrix(report_dfs[GENRE_REPORT])
    combined_df = union_by_name(
        [df.withColumn("report", lit(number)) for number, df in report_dfs.items()]
    )
    key_cols = ["report", "period", "pos", "genre"]
    return combined_df.fillna({"period": 0, "pos": 0, "genre": ""}).select(
        *key_cols, *combined_df.drop(*key_cols).columns
    )


def _read_film_genres(
    spark: SparkSession, data_dir: str, catalog_dir: str | None
) -> DataFrame:
    if catalog_dir is None:
        return get_latest_genres(inputs.detail_payloads(spark, data_dir, spread=True))
    store = CatalogStore(spark, catalog_dir)
    if store.films.log.next_run() == 0:
        raise FileNotFoundError(f"No catalog has been stored in {catalog_dir}")
    return store.read()


def _write_reports(
    totals_df: DataFrame,
    films: DataFrame | None,
    out_dir: str | None,
    numbers: Sequence[int],
) -> dict[int, DataFrame]:
    """Write the reports concurrently and return them as read back from storage, keyed by report number."""
    out_dir = resolve_output_dir(totals_df.sparkSession, out_dir)

    def write_report(report: Report) -> DataFrame:
        return publish(report.build(totals_df, films), f"{out_dir}/{report.name}")

    return dict(
        zip(
            numbers,
            run_concurrently(
                totals_df.sparkSession,
                write_report,
                [REPORTS[number] for number in numbers],
            ),
        )
    )


def _compute_control_total(number: int, report_df: DataFrame) -> DataFrame:
    report = REPORTS[number]
    values_sql = ", ".join(
        [
            "0",
            *(
                f"`{name}`"
                for name in fnmatch.filter(report_df.columns, report.totalled)
            ),
        ]
    )
    row_total_expr = f"aggregate(array({values_sql}), 0L, (so_far, value) -> so_far + coalesce(value, 0))"
    return report_df.select(
        lit(number).alias("report"),
        lit(report.name).alias("name"),
        count("*").alias("row_count"),
        sum_or_zero(row_total_expr).alias("total"),
    )
