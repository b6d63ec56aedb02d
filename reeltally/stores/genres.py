"""Stores for film genre lists and genre counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from reeltally.functions.numbers import totals_of
from reeltally.operators.arrivals import filter_valid_entries
from reeltally.operators.genres import find_changed_genres, count_genres
from reeltally.sources.details import (
    get_latest_genres,
    latest_genres_aggs,
    get_valid_details,
)
from reeltally.sources.parquet import PartitionedTable
from reeltally.sources.schemas import FILM_CATALOG
from reeltally.stores.changes import COMPACTION_INTERVAL, MergeOnReadTable
from reeltally.stores.ledger import DedupLedger
from reeltally.stores.staged import StagedTable

_DETAILS_SCHEMA = "item_id STRING, fetch_seq BIGINT, genres ARRAY<STRING>"
_CATALOG_SCHEMA = f"{FILM_CATALOG}, action STRING, written_in INT"
_CHARTED_SCHEMA = "period INT, item_id STRING"
_COUNTS_SCHEMA = "period INT, genre STRING, n BIGINT"


class CatalogStore:
    """The genre catalog. Each run writes only the films that it inserts or updates."""

    def __init__(
        self, spark: SparkSession, root: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self.films = MergeOnReadTable(
            spark, root, _CATALOG_SCHEMA, _get_latest_records, fold_every
        )

    def seed(self, catalog_df: DataFrame) -> None:
        """Initialise the store from an existing catalog. This is a no-op if a run has already finished."""
        if self.films.log.next_run() == 0:
            self._commit(catalog_df.withColumn("action", lit("unchanged")))

    def refresh(self, responses_df: DataFrame) -> None:
        """Upsert each film's genres from its latest valid response in ``responses_df``. Films are never deleted."""
        self._commit(
            find_changed_genres(self.films.read(), get_latest_genres(responses_df))
        )

    def read(self) -> DataFrame:
        """Return all films, with the ``action`` that the last run applied to each."""
        in_last_run = col("written_in") == self.films.log.next_run() - 1
        action = when(in_last_run, col("action")).otherwise("unchanged")
        return self.films.read().select("item_id", "genres", action.alias("action"))

    def _commit(self, films: DataFrame) -> None:
        run_id = self.films.log.next_run()
        self.films.commit(run_id, films.withColumn("written_in", lit(run_id)))


class FilmGenreStore:
    """Each film's latest genre list and valid response count (``answers``). A run writes only the films it affects.

    Responses may arrive out of order: an older or failed response never overwrites a newer valid one.
    """

    def __init__(
        self, spark: SparkSession, root: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self.films = MergeOnReadTable(
            spark,
            root,
            f"{_DETAILS_SCHEMA}, answers BIGINT",
            _merge_film_details,
            fold_every,
        )
        self.answers = DedupLedger(
            spark,
            f"{root}/answers",
            _DETAILS_SCHEMA,
            key=["fetch_seq"],
            locator=["fetch_seq"],
        )

    def load(self, responses_df: DataFrame) -> None:
        """Ingest detail responses in a single run."""
        run_id = self.films.log.next_run()
        inserted_df = self.answers.admit(
            get_valid_details(responses_df).distinct(), run_id, responses_df
        )
        self.films.commit(
            run_id, _merge_film_details(inserted_df.withColumn("answers", lit(1)))
        )

    def read(self) -> DataFrame:
        """Return all films."""
        return self.films.read()


class GenreCountStore:
    """Distinct film counts per period and genre, stored in ``<root>/counts``. A film counts once per quarter."""

    def __init__(self, spark: SparkSession, root: str):
        self.counts = StagedTable(
            PartitionedTable(spark, f"{root}/counts", _COUNTS_SCHEMA), root
        )
        self.charted = DedupLedger(
            spark,
            f"{root}/charted",
            _CHARTED_SCHEMA,
            key=["period", "item_id"],
            locator=["period"],
        )

    def load(self, entries: DataFrame, films: DataFrame) -> None:
        """Increment the counts for films that are new to a period, looking up their genres in ``films``."""
        run_id = self.counts.begin()
        charted_df = filter_valid_entries(entries, "item_id").select(
            "period", "item_id"
        )
        inserted_df = self.charted.admit(charted_df.distinct(), run_id, charted_df)
        existing_df = self.counts.table.read(
            self.counts.partitions_touched_by(inserted_df)
        )
        counts_df = existing_df.unionByName(count_genres(inserted_df, films, "period"))
        self.counts.commit(
            run_id, counts_df.groupBy("period", "genre").agg(*totals_of("n"))
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.table.read().select("period", "genre", "n")


def _get_latest_records(films: DataFrame) -> DataFrame:
    latest_record = max_by(struct("genres", "action", "written_in"), "written_in")
    return (
        films.groupBy("item_id")
        .agg(latest_record.alias("last"))
        .select("item_id", "last.*")
    )


def _merge_film_details(films: DataFrame) -> DataFrame:
    return films.groupBy("item_id").agg(*latest_genres_aggs(), *totals_of("answers"))
