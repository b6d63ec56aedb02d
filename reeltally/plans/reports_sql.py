"""DuckDB SQL equivalents of the jobs in ``reports``, with all four reports selected."""

from reeltally.plans.genres_sql import (
    GENRE_MATRIX,
    REFRESH_FILM_CATALOG,
    STACK_GENRE_TABLES,
)
from reeltally.plans.loads_sql import UPSERT_CHART_RESPONSES
from reeltally.plans.rankings_sql import POOLED_LEADERBOARD, QUARTER_LEADERBOARD
from reeltally.plans.statistics_sql import SALES_SCREENS_REPORT

RUN_REPORTS = f"""
SELECT report, name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM (
    SELECT 1, 'quarter_leaderboard', count(*), sum(audience) FROM ({QUARTER_LEADERBOARD})
    UNION ALL SELECT 2, 'pooled_leaderboard', count(*), sum(audience) FROM ({POOLED_LEADERBOARD})
    UNION ALL SELECT 3, 'sales_screens_report', count(*), sum(screens) FROM ({SALES_SCREENS_REPORT})
    UNION ALL SELECT 4, 'genre_matrix', (SELECT count(DISTINCT period) FROM stored_totals), sum(n)
        FROM ({GENRE_MATRIX})
) written(report, name, row_count, total)
"""


def _use_updated_tables(report_sql: str) -> str:
    return report_sql.replace("stored_totals", "merged_totals").replace(
        "film_catalog", "refreshed_catalog"
    )


LOAD_AND_REPORT = f"""
WITH merged_totals AS MATERIALIZED ({UPSERT_CHART_RESPONSES}), refreshed_catalog AS ({REFRESH_FILM_CATALOG})
SELECT report, coalesce(period, 0) AS period, coalesce(pos, 0) AS pos, coalesce(genre, '') AS genre,
    title, open_date, audience, audience_text, sales, screens, marker_size, fitted_screens, n
FROM (
    SELECT 1 AS report, * FROM ({_use_updated_tables(QUARTER_LEADERBOARD)})
    UNION ALL BY NAME SELECT 2 AS report, * FROM ({_use_updated_tables(POOLED_LEADERBOARD)})
    UNION ALL BY NAME SELECT 3 AS report, * FROM ({_use_updated_tables(SALES_SCREENS_REPORT)})
    UNION ALL BY NAME SELECT 4 AS report, * FROM ({_use_updated_tables(STACK_GENRE_TABLES)})
)
"""
