"""The quarter-by-genre matrix in wide and long format. Missing genres are null, never 0."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reeltally.operators.genres import count_genres
from reeltally.sources.schemas import empty_dataframe
from reeltally.sources.scratch import checkpoint

COLUMN_PREFIX = "genre_"


def encode_genre_column_name(genre: str) -> str:
    """Encode a genre as a prefixed column name. URL decoding recovers the genre exactly.

    Spark column names are case-insensitive, but ``Drama`` and ``DRAMA`` are different genres. Title-case
    words stay readable, while punctuation and letters that deviate from title case are percent-encoded.
    """
    parts = []
    for prev_char, char in zip(f" {genre}", genre):
        is_caseless = char.isalnum() and char.lower() == char.upper()
        is_title_case = (
            char.isascii() and char.isalpha() and char.islower() == prev_char.isalpha()
        )
        parts.append(
            char
            if is_caseless or is_title_case
            else "%" + char.encode().hex("%").upper()
        )
    return COLUMN_PREFIX + "".join(parts)


def collect_distinct_genres(counts: DataFrame) -> list[str]:
    """Collect the distinct non-null genres, raising ``ValueError`` if they exceed Spark's pivot limit."""
    limit = int(counts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    genre_rows = counts.select("genre").dropna().distinct().take(limit + 1)
    if len(genre_rows) > limit:
        raise ValueError(
            f"More than {limit} genres: raise spark.sql.pivotMaxValues or use the long counts"
        )
    return [row.genre for row in genre_rows]


def pad_missing_periods(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a null-genre row for each period in ``totals``, so periods without counts still get a matrix row."""
    return counts.unionByName(
        totals.select("period").distinct(), allowMissingColumns=True
    )


def pivot_genres(counts: DataFrame, genre_columns: Mapping[str, str]) -> DataFrame:
    """Pivot genre counts to one row per period. ``genre_columns`` maps each genre to its output column name."""
    if not genre_columns:
        return counts.select("period").distinct()
    return (
        counts.groupBy("period")
        .pivot("genre", list(genre_columns))
        .sum("n")
        .toDF("period", *genre_columns.values())
    )


def genre_matrix(counts: DataFrame) -> DataFrame:
    """Build a matrix with one row per period and one column per distinct genre."""
    counts = checkpoint(counts)
    return pivot_genres(
        counts,
        {
            genre: encode_genre_column_name(genre)
            for genre in sorted(collect_distinct_genres(counts))
        },
    )


def films_by_genre(totals: DataFrame, films: DataFrame) -> DataFrame:
    """Build the matrix of film counts for each quarter in ``totals``, using the genre lists in ``films``."""
    return genre_matrix(
        pad_missing_periods(count_genres(totals, films, "period"), totals)
    )


def unpivot_genre_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a wide matrix to one ``(period, genre, n)`` row per cell, including null cells."""
    if matrix.columns == ["period"]:
        return empty_dataframe(
            matrix.sparkSession, "period INT, genre STRING, n BIGINT"
        )
    cells = matrix.unpivot("period", None, "name", "n")
    return cells.selectExpr(
        "period", f"url_decode(substr(name, {len(COLUMN_PREFIX) + 1})) AS genre", "n"
    )
