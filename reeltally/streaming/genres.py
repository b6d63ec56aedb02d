"""Streaming jobs that update the genre tables. Neither job depends on arrival order."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import inputs
from reeltally.sources.landing import LandingFolder
from reeltally.sources.schemas import CHART_ENTRIES, DETAIL_PAYLOADS
from reeltally.stores.changes import COMPACTION_INTERVAL
from reeltally.stores.genres import FilmGenreStore, GenreCountStore
from reeltally.streaming.runner import load_each_batch


def stream_genre_counts(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update the count of charted films per quarter and genre, using the catalog in ``data_dir``."""
    store = GenreCountStore(spark, out_dir)
    catalog_df = inputs.film_catalog(spark, data_dir)
    load_each_batch(
        landing.stream(spark, CHART_ENTRIES),
        lambda batch_df: store.load(batch_df, catalog_df),
        out_dir,
        every,
    )
    return store.read()


def stream_film_genres(
    spark: SparkSession,
    landing: LandingFolder,
    out_dir: str,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Update each film's latest genre list as detail responses arrive.

    Each micro-batch writes only the films it affects. The changes are compacted every ``fold_every`` micro-batches.
    """
    store = FilmGenreStore(spark, out_dir, fold_every)
    load_each_batch(landing.stream(spark, DETAIL_PAYLOADS), store.load, out_dir, every)
    return store.read()
