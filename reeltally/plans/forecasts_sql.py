"""DuckDB reference query for the only job in ``forecasts`` that has a closed-form solution."""

from reeltally.plans.shared_sql import WEEKLY

WEEKLY_SALES_MODEL = f"""
WITH {WEEKLY},
cases AS (SELECT * FROM weekly WHERE audience IS NOT NULL AND sales IS NOT NULL AND screens IS NOT NULL),
moments AS (
    SELECT tested.period, count(*) AS n_train, avg(audience) AS a, avg(screens) AS s, avg(sales) AS y,
        var_pop(audience) AS aa, var_pop(screens) AS ss, covar_pop(audience, screens) AS sa,
        covar_pop(audience, sales) AS ay, covar_pop(screens, sales) AS sy
    FROM (SELECT DISTINCT period FROM cases) tested JOIN cases ON cases.period < tested.period
    GROUP BY tested.period
),
planes AS (
    SELECT period, n_train,
        CASE WHEN aa * ss - sa * sa > 1e-12 * aa * ss THEN aa * ss - sa * sa END AS determinant,
        (ay * ss - sy * sa) / determinant AS per_admission,
        (sy * aa - ay * sa) / determinant AS per_screen,
        y - per_admission * a - per_screen * s AS intercept
    FROM moments
)
SELECT period, n_train, count(*) AS n_test, intercept, per_admission, per_screen,
    sqrt(avg((sales - intercept - per_admission * audience - per_screen * screens) ** 2)) AS rmse
FROM cases JOIN planes USING (period)
GROUP BY period, n_train, intercept, per_admission, per_screen
"""
