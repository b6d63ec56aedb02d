"""Jobs that aggregate charted films by genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.operators import genres, matrix
from reeltally.operators.arrivals import (
    assign_period,
    select_first_arrivals,
    filter_valid_entries,
)
from reeltally.operators.ranking import chart_order, top_k_per_group
from reeltally.operators.totals import get_first_item_ids
from reeltally.sources import inputs
from reeltally.sources.charts import parse_chart_responses, good_entries
from reeltally.sources.details import get_latest_genres
from reeltally.sources.parquet import publish, union_period_tables, write_period_tables
from reeltally.sources.scratch import resolve_output_dir
from reeltally.stores.genres import CatalogStore

PIVOT_GENRES = ("Action", "Animation", "Comedy", "Drama", "SF", "Western")


def wide_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charted films by genre in wide format: one row per quarter and one column per genre found.

    Genres come from each film's latest valid detail response. Release dates are ignored.
    """
    film_genres = get_latest_genres(
        inputs.detail_payloads(spark, data_dir, spread=True)
    )
    return matrix.films_by_genre(inputs.stored_totals(spark, data_dir), film_genres)


def genre_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quarter-by-genre matrix to ``<out_dir>/genre_matrix`` and return it cell by cell."""
    wide_matrix = publish(
        wide_genre_matrix(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/genre_matrix",
    )
    return matrix.unpivot_genre_matrix(wide_matrix)


def pivot_genres(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PIVOT_GENRES
) -> DataFrame:
    """Pivot film counts to one row per quarter, with a lowercase column for each genre in ``names``."""
    totals = inputs.stored_totals(spark, data_dir)
    counts = genres.count_genres(totals, inputs.film_catalog(spark, data_dir), "period")
    selected_counts = counts.filter(col("genre").isin(list(names)))
    return matrix.pivot_genres(
        matrix.pad_missing_periods(selected_counts, totals),
        {name: name.lower() for name in names},
    )


def stack_genre_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one table per quarter, with only that quarter's genre columns, and union them into one matrix.

    The tables are written to ``<out_dir>/genres_<period>``. The matrix is returned in long format.
    """
    wide_matrix = matrix.films_by_genre(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )
    paths = write_period_tables(
        wide_matrix, f"{resolve_output_dir(spark, out_dir)}/genres_"
    )
    return matrix.unpivot_genre_matrix(union_period_tables(spark, paths))


def attach_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored totals to the film catalog on ``item_id`` and explode the genre list."""
    totals_with_genres = genres.attach_genres(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )
    return totals_with_genres.select(
        "period", "title", "genre_pos", "item_id", "audience", "genre"
    )


def genre_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by genre in the quarter they were released, rather than in every quarter they charted."""
    return genres.count_releases(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )


def genre_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by audience for each genre and quarter."""
    totals_with_genres = genres.attach_distinct_genres(
        inputs.stored_totals(spark, data_dir), inputs.film_catalog(spark, data_dir)
    )
    top_titles = top_k_per_group(
        totals_with_genres, ["period", "genre"], chart_order(), k
    )
    return top_titles.select("period", "genre", "pos", "title", "audience")


def genre_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weekly audience, sales and share of total admissions."""
    weekly_entries = select_first_arrivals(inputs.chart_entries(spark, data_dir))
    return genres.compute_audience_share(
        weekly_entries, inputs.film_catalog(spark, data_dir)
    )


def area_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charted films by area, quarter and genre."""
    entries = filter_valid_entries(inputs.chart_entries(spark, data_dir), "item_id")
    charted_films = entries.select("area_id", "period", "item_id").distinct()
    return genres.count_genres(
        charted_films, inputs.film_catalog(spark, data_dir), "area_id", "period"
    )


def payloads_to_genre_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute quarterly genre counts from raw chart and detail responses and write them to ``<out_dir>/genre_counts``."""
    entries = good_entries(
        parse_chart_responses(inputs.chart_payloads(spark, data_dir, spread=True))
    )
    film_genres = get_latest_genres(
        inputs.detail_payloads(spark, data_dir, spread=True)
    )
    counts = genres.count_genres(
        get_first_item_ids(assign_period(entries)), film_genres, "period"
    )
    return publish(counts, f"{resolve_output_dir(spark, out_dir)}/genre_counts")


def refresh_film_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed film details into the stored genre catalog, so that reports need not fetch them again.

    The store in ``out_dir`` is seeded from the film catalog. Rerunning the job leaves the genres unchanged.
    """
    store = CatalogStore(spark, resolve_output_dir(spark, out_dir))
    if store.films.log.next_run() == 0:
        store.seed(inputs.film_catalog(spark, data_dir))
    store.refresh(inputs.detail_payloads(spark, data_dir, spread=True))
    return store.read()
