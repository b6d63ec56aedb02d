"""Parse film detail responses into genre lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from reeltally.sources.documents import decode
from reeltally.sources.schemas import DETAIL_DOCUMENT


def parse_detail_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``genres`` to each response, or a rejection ``reason`` if it is invalid.

    The reason is ``bad_status``, ``bad_json`` or ``no_genres``. An empty genre list is valid.
    Genre names keep their original order and spelling; only nulls are dropped.
    """
    return decode(responses_df, DETAIL_DOCUMENT).selectExpr(
        *responses_df.columns,
        "filter(elements.genreNm, name -> name IS NOT NULL) AS genres",
        "IF(elements IS NULL, coalesce(failure, 'no_genres'), NULL) AS reason",
    )


def get_valid_details(responses_df: DataFrame) -> DataFrame:
    """Return ``item_id``, ``fetch_seq`` and ``genres`` for every valid response, including duplicates."""
    return (
        parse_detail_responses(responses_df)
        .filter("reason IS NULL")
        .select("item_id", "fetch_seq", "genres")
    )


def get_latest_genres(responses_df: DataFrame) -> DataFrame:
    """Return the genres from each film's latest valid response, so a later failure doesn't hide an earlier success."""
    return get_valid_details(responses_df).groupBy("item_id").agg(*latest_genres_aggs())


def latest_genres_aggs() -> list[Column]:
    """Return aggregate expressions for the highest ``fetch_seq`` and its ``genres``."""
    return [
        F.max("fetch_seq").alias("fetch_seq"),
        max_by("genres", "fetch_seq").alias("genres"),
    ]
