"""DuckDB SQL equivalents of the jobs in ``statistics``."""

from reeltally.plans.shared_sql import AREA_RANKED, CATALOG_GENRES, RANKED, WEEKLY


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


_REGRESSION_AGGREGATES = f"""
    count(*) AS n,
    CASE WHEN min(sales) < max(sales) THEN regr_slope(screens, sales) END AS slope,
    CASE WHEN min(sales) < max(sales) THEN regr_intercept(screens, sales) END AS intercept,
    {_correlation_sql("sales", "screens")} AS r
"""

SALES_SCREENS_FIT = f"WITH {RANKED} SELECT period, {_REGRESSION_AGGREGATES} FROM ranked WHERE pos <= 30 GROUP BY period"

SALES_SCREENS_REPORT = f"""
WITH {RANKED}
SELECT period, CAST(pos AS INT) AS pos, sales, screens,
    40 + 360 * coalesce(
        (screens - min(screens) OVER ()) / nullif(max(screens) OVER () - min(screens) OVER (), 0), 0
    ) AS marker_size,
    intercept + slope * sales AS fitted_screens
FROM ranked JOIN ({SALES_SCREENS_FIT}) USING (period)
WHERE pos <= 30
"""

AREA_SALES_SCREENS_FIT = f"""
WITH {WEEKLY}, {AREA_RANKED}
SELECT area_id, period, {_REGRESSION_AGGREGATES} FROM area_ranked WHERE pos <= 30 GROUP BY area_id, period
"""

GENRE_SALES_SCREENS_FIT = f"""
WITH {CATALOG_GENRES}
SELECT period, genre, {_REGRESSION_AGGREGATES}
FROM stored_totals JOIN (SELECT DISTINCT * FROM film_genres) USING (item_id)
GROUP BY period, genre
"""

MEASURE_CORRELATIONS = f"""
WITH {WEEKLY}
SELECT period, count(*) AS n,
    {_correlation_sql("audience", "sales")} AS r_audience_sales,
    {_correlation_sql("audience", "screens")} AS r_audience_screens,
    {_correlation_sql("sales", "screens")} AS r_sales_screens
FROM weekly
WHERE audience IS NOT NULL AND sales IS NOT NULL AND screens IS NOT NULL
GROUP BY period
"""

RANK_CORRELATION = f"""
SELECT period, count(*) AS n, {_correlation_sql("by_sales", "by_screens")} AS rho
FROM (
    SELECT period,
        rank() OVER (PARTITION BY period ORDER BY sales)
            + (count(*) OVER (PARTITION BY period, sales) - 1) / 2 AS by_sales,
        rank() OVER (PARTITION BY period ORDER BY screens)
            + (count(*) OVER (PARTITION BY period, screens) - 1) / 2 AS by_screens
    FROM stored_totals
)
GROUP BY period
"""

SCREEN_OUTLIERS = f"""
WITH fitted AS (
    SELECT period, title, sales, screens, intercept + slope * sales AS fitted_screens
    FROM stored_totals JOIN (SELECT period, {_REGRESSION_AGGREGATES} FROM stored_totals GROUP BY period) USING (period)
),
spread AS (SELECT period, sqrt(avg((screens - fitted_screens) ** 2)) AS rms FROM fitted GROUP BY period)
SELECT fitted.*, (screens - fitted_screens) / rms AS score
FROM fitted JOIN spread USING (period)
WHERE rms > 1e-9 AND abs(score) > 3
"""
