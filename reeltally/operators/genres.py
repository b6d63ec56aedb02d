"""Genre transformations for charted films. Names are matched exactly, and the empty string is a valid genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
)

from reeltally.functions.dates import period_of_date
from reeltally.functions.numbers import sum_or_zero, totals_of


def explode_genres(films: DataFrame) -> DataFrame:
    """Explode ``genres`` to one row per element with a 1-based ``genre_pos``, keeping nulls and duplicates."""
    exploded = films.select("*", posexplode("genres").alias("genre_pos", "genre")).drop(
        "genres"
    )
    return exploded.withColumn("genre_pos", col("genre_pos") + 1)


def attach_genres(df: DataFrame, films: DataFrame) -> DataFrame:
    """Join each row to its film and return one row per element of the genre list."""
    return explode_genres(df.join(films.select("item_id", "genres"), "item_id"))


def attach_distinct_genres(df: DataFrame, films: DataFrame) -> DataFrame:
    """Join each row to its film and return one row per distinct, non-null ``genre``."""
    with_distinct_genres = films.withColumn("genres", array_distinct("genres"))
    return (
        attach_genres(df, with_distinct_genres)
        .filter(isnotnull("genre"))
        .drop("genre_pos")
    )


def count_genres(df: DataFrame, films: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per group and genre as ``n``. A row counts once per non-null genre of its film, including duplicates.

    Rows are pre-aggregated per film before the join, so a film ID with many titles is only one row per group.
    """
    film_counts = df.groupBy(*group_cols, "item_id").count()
    with_genres = attach_genres(film_counts, films).filter(isnotnull("genre"))
    return with_genres.groupBy(*group_cols, "genre").agg(F.sum("count").alias("n"))


def count_releases(totals: DataFrame, films: DataFrame) -> DataFrame:
    """Count ``films`` per genre and release quarter, using each film's earliest stored ``open_date``."""
    releases = (
        totals.filter(isnotnull("open_date"))
        .groupBy("item_id")
        .agg(period_of_date("min(open_date)").alias("release_period"))
    )
    return (
        attach_distinct_genres(releases, films)
        .groupBy("release_period", "genre")
        .agg(count("*").alias("films"))
    )


def compute_audience_share(weekly: DataFrame, films: DataFrame) -> DataFrame:
    """Compute each genre's weekly audience and sales, and its ``share`` of that week's total admissions.

    A film counts fully towards each of its genres, and exactly once towards the weekly total even if it has
    no genre. Areas are pre-aggregated before the join, so a film on every chart is only one row per week.
    """
    film_totals = weekly.groupBy("week_start", "item_id").agg(
        *totals_of("audience", "sales")
    )
    exploded = film_totals.join(films, "item_id", "left").select(
        "week_start",
        "audience",
        "sales",
        posexplode_outer(array_distinct("genres")).alias("index", "genre"),
    )
    genre_totals = exploded.groupBy("week_start", "genre").agg(
        *totals_of("audience", "sales"),
        sum_or_zero("IF(index > 0, 0, audience)").alias("counted_once")
    )
    week_total = F.sum("counted_once").over(Window.partitionBy("week_start"))
    shares = genre_totals.withColumn("share", try_divide("audience", week_total))
    return shares.filter(isnotnull("genre")).drop("counted_once")


def find_changed_genres(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming genre lists that differ from the catalog, with ``action`` set to ``inserted`` or ``updated``."""
    existing = catalog.select(
        "item_id", col("genres").alias("stored"), lit("updated").alias("action")
    )
    changed = incoming.join(existing, "item_id", "left").filter(
        "genres IS DISTINCT FROM stored"
    )
    return changed.select("item_id", "genres", "action").fillna({"action": "inserted"})
