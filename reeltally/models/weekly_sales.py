"""Linear regression of weekly sales on audience and screens, with quarterly walk-forward validation."""

from pyspark.sql import DataFrame

from reeltally.sources.scratch import materialize

# In the moment columns, a is audience, s is screens and y is sales. Each CTE after the first processes one row
# per quarter, which bounds the size of the windows and the broadcast.
_WALK_FORWARD_SQL = """
WITH moments AS (
    SELECT period, count(*) AS n, avg(audience) AS a, avg(screens) AS s, avg(sales) AS y,
        var_pop(audience) AS aa, var_pop(screens) AS ss, covar_pop(screens, audience) AS sa,
        covar_pop(audience, sales) AS ay, covar_pop(screens, sales) AS sy,
        min(audience) AS least_a, max(audience) AS greatest_a, min(screens) AS least_s, max(screens) AS greatest_s
    FROM {cases}
    GROUP BY period
),
training_means AS (
    SELECT *, sum(n) OVER earlier AS n_train,
        sum(n * a) OVER earlier / sum(n) OVER earlier AS mean_a,
        sum(n * s) OVER earlier / sum(n) OVER earlier AS mean_s,
        sum(n * y) OVER earlier / sum(n) OVER earlier AS mean_y,
        sum(n) OVER earlier / (sum(n) OVER earlier + n) AS pull,
        min(least_a) OVER earlier < max(greatest_a) OVER earlier
            AND min(least_s) OVER earlier < max(greatest_s) OVER earlier AS both_vary
    FROM moments
    WINDOW earlier AS (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- A quarter adds its own scatter, and a term for how far its means lie from those before it. Unlike raw sums
-- of products this loses no digits (Chan, Golub and LeVeque, 1979).
training_scatter AS (
    SELECT period, n_train, mean_a, mean_s, mean_y, both_vary,
        sum(n * (aa + coalesce(pull * (a - mean_a) * (a - mean_a), 0))) OVER earlier AS aa,
        sum(n * (ss + coalesce(pull * (s - mean_s) * (s - mean_s), 0))) OVER earlier AS ss,
        sum(n * (sa + coalesce(pull * (s - mean_s) * (a - mean_a), 0))) OVER earlier AS sa,
        sum(n * (ay + coalesce(pull * (a - mean_a) * (y - mean_y), 0))) OVER earlier AS ay,
        sum(n * (sy + coalesce(pull * (s - mean_s) * (y - mean_y), 0))) OVER earlier AS sy
    FROM training_means
    WINDOW earlier AS (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- Audience and screens count as collinear if their squared correlation is within 1e-12 of 1.
planes AS (
    SELECT period, n_train,
        IF(both_vary AND aa * ss - sa * sa > 1e-12 * aa * ss, aa * ss - sa * sa, NULL) AS determinant,
        (ay * ss - sy * sa) / determinant AS per_admission,
        (sy * aa - ay * sa) / determinant AS per_screen,
        mean_y - per_admission * mean_a - per_screen * mean_s AS intercept
    FROM training_scatter
    WHERE n_train > 0
)
SELECT /*+ BROADCAST(planes) */ period, n_train, count(*) AS n_test, intercept, per_admission, per_screen,
    sqrt(avg(pow(sales - intercept - per_admission * audience - per_screen * screens, 2))) AS rmse
FROM {cases} JOIN planes USING (period)
GROUP BY period, n_train, intercept, per_admission, per_screen
"""


def evaluate_walk_forward(weekly: DataFrame) -> DataFrame:
    """For each period after the first, fit least squares on all earlier entries and report the test ``rmse``.

    Entries are aggregated to one row of moments per period, from which all models are fitted at once.
    A second pass evaluates them. The coefficients and error are null when the fit is not unique.
    """
    cases = materialize(
        weekly.select("period", "audience", "screens", "sales").dropna()
    )
    return weekly.sparkSession.sql(_WALK_FORWARD_SQL, cases=cases)
