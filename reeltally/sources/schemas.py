"""Explicit schemas for the input tables and the JSON response bodies. Schema inference is never used."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MEASURES = ["audience", "audience_cum", "sales", "screens"]

CHART_PAYLOADS = "batch_seq BIGINT, area_id BIGINT, request_date DATE, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
CHART_ENTRIES = (
    "batch_seq BIGINT, entry_pos INT, area_id BIGINT, fetched_at TIMESTAMP_NTZ, week_start DATE, "
    "item_id STRING, title STRING, open_date DATE, "
    "audience BIGINT, audience_cum BIGINT, sales BIGINT, screens BIGINT"
)
DETAIL_PAYLOADS = "fetch_seq BIGINT, item_id STRING, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
FILM_CATALOG = "item_id STRING, genres ARRAY<STRING>"
STORED_TOTALS = (
    "period INT, title STRING, item_id STRING, open_date DATE, "
    "audience BIGINT, audience_cum BIGINT, sales BIGINT, screens BIGINT, last_week DATE"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order. Struct columns are not supported."""
    return [column.split()[0] for column in schema.split(",")]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


class DocumentFormat(NamedTuple):
    """The schema of a JSON document whose payload is a single array of objects.

    Every leaf field is declared as a string, because the service sends both quoted and unquoted numbers.
    """

    layout: str
    element: str
    list_path: str


# Field names match the chart service's two response formats.
CHART_DOCUMENT = DocumentFormat(
    layout="STRUCT<boxOfficeResult: STRUCT<showRange: STRING, weeklyBoxOfficeList: ARRAY<{element}>>>",
    element=(
        "STRUCT<movieCd: STRING, movieNm: STRING, openDt: STRING, "
        "audiCnt: STRING, audiAcc: STRING, salesAmt: STRING, scrnCnt: STRING>"
    ),
    list_path="boxOfficeResult.weeklyBoxOfficeList",
)
DETAIL_DOCUMENT = DocumentFormat(
    layout="STRUCT<movieInfoResult: STRUCT<movieInfo: STRUCT<genres: ARRAY<{element}>>>>",
    element="STRUCT<genreNm: STRING>",
    list_path="movieInfoResult.movieInfo.genres",
)
