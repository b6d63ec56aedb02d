import random
from itertools import combinations

import numpy as np
import pytest

from reeltally.operators import regression
from reeltally.operators.bootstrap import fit_confidence_band
from reeltally.operators.robust_fit import fit_least_absolute_deviations
from reeltally.plans import statistics
from reeltally.plans.shared_sql import RANKED
from reeltally.sources.schemas import STORED_TOTALS
from tests.support import make_df, run_duckdb_query, make_totals_row, values


def make_totals_from_points(spark, *point_sets):
    rows = [
        make_totals_row(period, f"Film {n}", -n, sales=sales, screens=screens)
        for period, points in enumerate(point_sets, 1)
        for n, (sales, screens) in enumerate(points)
    ]
    return make_df(spark, rows, STORED_TOTALS)


def brute_force_min_abs_error(x, y):
    """Return the minimum mean absolute error by trying every pair of points, since an optimal line passes through two."""
    pairs = ((i, j) for i, j in combinations(range(len(x)), 2) if x[i] != x[j])
    return min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in pairs
    )


def assert_near_optimal_fit(fit, x, y):
    x, y = np.array(x, float), np.array(y, float)
    assert fit.n == len(x)
    if len(set(x)) < 2:
        assert (fit.slope, fit.intercept, fit.mean_abs_error) == (None, None, None)
    else:
        assert fit.mean_abs_error == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-6
        )
        assert fit.mean_abs_error <= brute_force_min_abs_error(x, y) * 1.005 + 1e-6


def test_linear_fit_and_marker_sizes_match_known_values(spark):
    totals_df = make_totals_from_points(
        spark, [(100, 2), (200, 4), (300, 5), (400, 4), (500, 5)]
    )
    assert values(regression.linear_fit(totals_df, ["period"]))[0] == pytest.approx(
        (1, 5, 0.006, 2.2, 0.7745967)
    )
    _, sizes, fitted = zip(
        *values(
            regression.sales_screens_report(totals_df),
            "pos",
            "marker_size",
            "fitted_screens",
        )
    )
    assert sizes == pytest.approx([40, 280, 400, 280, 400])
    assert fitted == pytest.approx([2.8, 3.4, 4.0, 4.6, 5.2])


def test_constant_columns_return_null_regardless_of_partitioning(
    spark, many_partitions
):
    constant = 10**15 + 1
    totals_df = make_totals_from_points(
        spark,
        [(1, 1)],
        [(constant, n) for n in range(343)],
        [(n, constant) for n in range(343)],
    )
    fits = values(
        regression.linear_fit(totals_df.repartition(7), ["period"]),
        "period",
        "slope",
        "r",
    )
    assert fits == [(1, None, None), (2, None, None), (3, 0.0, None)]


def test_outlier_detection_ignores_floating_point_error(spark):
    collinear_points = [(7 * n, 3 * n + 1) for n in [*range(60), 10**12 + 1]]
    points_with_outlier = [(n, 1000 * n + (n == 30)) for n in range(60)]
    outliers_df = regression.find_residual_outliers(
        make_totals_from_points(spark, collinear_points, points_with_outlier),
        ["period"],
        3,
    )
    assert values(outliers_df, "period", "sales") == [(2, 30)]


def test_rank_correlation_is_invariant_to_monotonic_transforms(spark, many_partitions):
    rng = random.Random(3)
    points = [(rng.randrange(30), rng.choice([1, 1, 1, 2, 9])) for _ in range(300)]
    transformed = [(x**5, 100 * y - 7) for x, y in points]
    (_, _, rho), (_, _, transformed_rho) = values(
        regression.compute_rank_correlation(
            make_totals_from_points(spark, points, transformed), ["period"]
        )
    )
    assert rho == pytest.approx(transformed_rho)


def test_robust_fit_handles_edge_cases(spark, many_partitions):
    rng = random.Random(4)
    point_sets = [
        [(5, 1), (5, 2)],
        [(1, 1), (3, 8)],
        [(n, 3 * n + 2) for n in range(50)],
        [(n, 3 * n + 2) for n in range(50)] + [(25, 10**12)],
        [(n, 4) for n in range(50)] + [(10**11, 9000)],
        [(rng.randrange(2), rng.randrange(3)) for _ in range(80)],
        [(10**7 + rng.randrange(50), rng.randrange(-50, 50)) for _ in range(80)],
        [
            (int(rng.paretovariate(0.3)), int(rng.paretovariate(0.5)))
            for _ in range(120)
        ],
        [(n, n * rng.choice([-5, 5])) for n in range(-60, 60)],
    ]
    fits = (
        fit_least_absolute_deviations(make_totals_from_points(spark, *point_sets))
        .orderBy("period")
        .collect()
    )
    for fit, points in zip(fits, point_sets, strict=True):
        assert_near_optimal_fit(fit, *zip(*points))


def test_robust_fit_is_near_optimal_on_stored_totals(spark, data_dir):
    points = run_duckdb_query(
        "SELECT list(sales), list(screens) FROM stored_totals GROUP BY period ORDER BY period",
        data_dir,
    )
    fits = (
        statistics.robust_sales_screens_fit(spark, data_dir).orderBy("period").collect()
    )
    for fit, (x, y) in zip(fits, points.fetchall(), strict=True):
        assert_near_optimal_fit(fit, x, y)


def test_confidence_band_matches_larger_reference_bootstrap(spark, data_dir):
    samples = run_duckdb_query(
        f"""WITH {RANKED} SELECT period, list(sales), list(screens) FROM ranked WHERE pos <= 30
        GROUP BY period HAVING min(sales) < max(sales)""",
        data_dir,
    ).fetchall()
    band = (
        statistics.fit_confidence_band(spark, data_dir)
        .toPandas()
        .sort_values("grid_pos")
    )
    assert len(band) == 100 * len(samples)
    for period, *point_lists in samples:
        x, y = np.array(point_lists, float)
        period_band = band[band.period == period]
        grid = np.linspace(x.min(), x.max(), 100)
        assert list(period_band.sales) == pytest.approx(grid)
        assert list(period_band.fitted) == pytest.approx(
            np.polyval(np.polyfit(x, y, 1), grid)
        )

        resample_idx = np.random.default_rng(0).integers(len(x), size=(20_000, len(x)))
        resample_idx = resample_idx[np.ptp(x[resample_idx], axis=1) > 0]
        mean_x = x[resample_idx].mean(1, keepdims=True)
        mean_y = y[resample_idx].mean(1, keepdims=True)
        slopes = ((x[resample_idx] - mean_x) * y[resample_idx]).mean(1) / x[
            resample_idx
        ].var(1)
        predictions = mean_y + slopes[:, None] * (grid - mean_x)
        for bound, percentile_range in (
            (period_band.band_low, (0.5, 6)),
            (period_band.band_high, (94, 99.5)),
        ):
            min_allowed, max_allowed = np.percentile(
                predictions, percentile_range, axis=0
            )
            assert ((min_allowed - 1e-6 <= bound) & (bound <= max_allowed + 1e-6)).all()


def test_confidence_band_depends_on_seed_but_not_partitioning(spark, many_partitions):
    totals_df = make_totals_from_points(
        spark, [(n * n, n % 7) for n in range(40)], [(1, 5), (1, 6), (2, 9)]
    )
    band = values(fit_confidence_band(totals_df, grid=5))
    assert values(fit_confidence_band(totals_df.repartition(5), grid=5)) == band
    assert values(fit_confidence_band(totals_df, grid=5, seed=1)) != band
