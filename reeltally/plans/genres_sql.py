"""DuckDB reference queries for the jobs in ``genres``."""

from reeltally.plans.shared_sql import (
    CATALOG_GENRES,
    DETAIL_RESPONSES,
    PERIOD,
    MEASURE_SUMS,
    TOTALS,
    WEEKLY,
    WEEKLY_FROM_RESPONSES,
)

_DETAIL_GENRES = f"{DETAIL_RESPONSES}, film_genres AS (SELECT item_id, unnest(genres) AS genre FROM newest_answers)"

_MATRIX_CELLS = """
counts AS (SELECT period, genre, count(*) AS n FROM stored_totals JOIN film_genres USING (item_id) GROUP BY ALL),
cells AS (
    SELECT period, unnest((SELECT list(DISTINCT genre) FROM counts)) AS genre
    FROM (SELECT DISTINCT period FROM stored_totals)
)
SELECT period, genre, n FROM cells LEFT JOIN counts USING (period, genre)
"""

GENRE_MATRIX = f"WITH {_DETAIL_GENRES}, {_MATRIX_CELLS}"

STACK_GENRE_TABLES = f"WITH {CATALOG_GENRES}, {_MATRIX_CELLS}"

PIVOT_GENRES = f"""
WITH {CATALOG_GENRES}
SELECT period,
    nullif(count(*) FILTER (genre = 'Action'), 0) AS action,
    nullif(count(*) FILTER (genre = 'Animation'), 0) AS animation,
    nullif(count(*) FILTER (genre = 'Comedy'), 0) AS comedy,
    nullif(count(*) FILTER (genre = 'Drama'), 0) AS drama,
    nullif(count(*) FILTER (genre = 'SF'), 0) AS sf,
    nullif(count(*) FILTER (genre = 'Western'), 0) AS western
FROM stored_totals LEFT JOIN film_genres USING (item_id)
GROUP BY period
"""

ATTACH_GENRES = """
SELECT period, title, CAST(generate_subscripts(genres, 1) AS INT) AS genre_pos, item_id, audience,
    unnest(genres) AS genre
FROM stored_totals JOIN film_catalog USING (item_id)
"""

GENRE_RELEASE_COUNTS = f"""
WITH {CATALOG_GENRES}
SELECT CAST(year(released) * 10 + quarter(released) AS INT) AS release_period, genre,
    count(DISTINCT item_id) AS films
FROM (SELECT item_id, min(open_date) AS released FROM stored_totals GROUP BY item_id)
JOIN film_genres USING (item_id)
WHERE released IS NOT NULL
GROUP BY ALL
"""

GENRE_LEADERBOARD = f"""
WITH {CATALOG_GENRES}
SELECT period, genre,
    CAST(row_number() OVER (PARTITION BY period, genre ORDER BY audience DESC, item_id, title) AS INT) AS pos,
    title, audience
FROM stored_totals JOIN (SELECT DISTINCT * FROM film_genres) USING (item_id)
QUALIFY pos <= 10
"""

GENRE_AUDIENCE_SHARE = f"""
WITH {WEEKLY}, {CATALOG_GENRES},
per_genre AS (
    SELECT week_start, genre, {MEASURE_SUMS}
    FROM weekly JOIN (SELECT DISTINCT * FROM film_genres) USING (item_id)
    GROUP BY week_start, genre
),
per_week AS (SELECT week_start, sum(audience) AS admissions FROM weekly GROUP BY week_start)
SELECT week_start, genre, audience, sales, audience / nullif(admissions, 0) AS share
FROM per_genre JOIN per_week USING (week_start)
"""

AREA_GENRE_COUNTS = f"""
WITH {CATALOG_GENRES}
SELECT area_id, period, genre, count(*) AS n
FROM (SELECT DISTINCT area_id, {PERIOD} AS period, item_id FROM chart_entries WHERE week_start IS NOT NULL)
JOIN film_genres USING (item_id)
GROUP BY ALL
"""

PAYLOADS_TO_GENRE_COUNTS = f"""
WITH {WEEKLY_FROM_RESPONSES}, {TOTALS}, {_DETAIL_GENRES}
SELECT period, genre, count(*) AS n FROM totals JOIN film_genres USING (item_id) GROUP BY ALL
"""

REFRESH_FILM_CATALOG = f"""
WITH {DETAIL_RESPONSES}
SELECT item_id, coalesce(fresh.genres, known.genres) AS genres,
    CASE
        WHEN known.item_id IS NULL THEN 'inserted'
        WHEN fresh.genres IS NOT NULL AND fresh.genres IS DISTINCT FROM known.genres THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM film_catalog known FULL JOIN newest_answers fresh USING (item_id)
"""
