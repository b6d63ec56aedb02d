import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reeltally.models.audience import forecast_next_week
from reeltally.models.screens import predict_latest_period
from reeltally.models.weekly_sales import evaluate_walk_forward
from reeltally.operators.arrivals import select_first_arrivals
from reeltally.plans import forecasts
from reeltally.plans.shared_sql import WEEKLY
from reeltally.sources import inputs
from reeltally.sources.schemas import CHART_ENTRIES, FILM_CATALOG, STORED_TOTALS
from tests.support import (
    make_entry,
    make_df,
    run_duckdb_query,
    sample_dir,
    make_totals_row,
    values,
)

FORECAST_SAMPLES_SQL = f"""
WITH {WEEKLY}
SELECT now.area_id, now.week_start, now.title, now.audience, later.audience
FROM weekly now JOIN weekly later
    ON later.area_id = now.area_id AND later.title = now.title AND later.week_start = now.week_start + 7
WHERE now.audience IS NOT NULL AND later.audience IS NOT NULL
"""


def make_sales_samples(spark, *periods):
    rows = [
        {"period": period, "audience": audience, "screens": screens, "sales": sales}
        for period, samples in enumerate(periods, 1)
        for audience, screens, sales in samples
    ]
    return make_df(
        spark, rows, "period INT, audience BIGINT, screens BIGINT, sales BIGINT"
    )


def test_walk_forward_fits_ols_on_all_earlier_quarters(spark, many_partitions):
    rng = random.Random(6)
    periods = [
        [
            (rng.randrange(10**n), rng.randrange(9), rng.randrange(10**9))
            for _ in range(40)
        ]
        for n in (2, 3, 4)
    ]
    for period, n_train, n_test, *coefs, rmse in values(
        evaluate_walk_forward(make_sales_samples(spark, *periods))
    ):
        train = np.insert(np.concatenate(periods[: period - 1]), 0, 1, axis=1)
        test = np.insert(periods[period - 1], 0, 1, axis=1)
        expected_coefs = np.linalg.lstsq(train[:, :3], train[:, 3], rcond=None)[0]
        assert (n_train, n_test) == (len(train), len(test))
        assert coefs == pytest.approx(expected_coefs)
        assert rmse == pytest.approx(
            np.sqrt(np.mean((test[:, :3] @ expected_coefs - test[:, 3]) ** 2))
        )


def test_rank_deficient_fit_returns_null_rmse(spark, many_partitions):
    constant = [(10, 3, n) for n in range(49)]
    collinear = [(3 * n + 1, n, n * n) for n in range(49)]
    result = evaluate_walk_forward(
        make_sales_samples(
            spark, constant, collinear, [(5, 5, 5)], [(1, 1, 1)]
        ).repartition(3)
    )
    assert [rmse is None for _, rmse in values(result, "period", "rmse")] == [
        True,
        True,
        False,
    ]


def test_screens_model_beats_linear_baseline(spark, data_dir):
    totals = run_duckdb_query("SELECT * FROM stored_totals", data_dir).df()
    train = totals[totals.period < totals.period.max()]
    test = totals[totals.period == totals.period.max()]
    result = forecasts.screens_model(spark, data_dir).toPandas()
    assert sorted(zip(result.title, result.screens)) == sorted(
        zip(test.title, test.screens)
    )
    assert (
        np.isfinite(result.predicted_screens).all()
        and (result.predicted_screens >= 0).all()
    )
    if len(train) >= 1000:
        baseline = np.polyval(np.polyfit(train.sales, train.screens, 1), test.sales)
        assert (result.predicted_screens - result.screens).abs().mean() < 0.8 * (
            baseline - test.screens
        ).abs().mean()


def test_screens_model_is_deterministic_and_has_no_label_leakage(spark):
    totals_df = inputs.stored_totals(spark, sample_dir("sf0.01"))
    catalog_df = inputs.film_catalog(spark, sample_dir("sf0.01"))
    latest_period = totals_df.agg(F.max("period")).first()[0]
    masked_df = totals_df.withColumn(
        "screens", when(col("period") == latest_period, 0).otherwise(col("screens"))
    )
    expected, actual = (
        predict_latest_period(df, catalog_df)
        for df in (totals_df, masked_df.repartition(5))
    )
    assert values(expected, "title", "predicted_screens") == values(
        actual, "title", "predicted_screens"
    )


@pytest.mark.parametrize(
    "past_screens, expected", [([], None), ([6], 6), ([0, 0], 0), ([-3, -4], 0)]
)
def test_screens_model_handles_little_or_no_training_data(
    spark, past_screens, expected
):
    rows = [
        make_totals_row(20191, f"Film {n}", screens=screens)
        for n, screens in enumerate(past_screens)
    ]
    totals_df = make_df(
        spark, [*rows, make_totals_row(20192, "New", open_date=None)], STORED_TOTALS
    )
    result = predict_latest_period(totals_df, make_df(spark, [], FILM_CATALOG))
    assert result.first().predicted_screens == pytest.approx(expected, abs=1e-4)


def test_audience_forecast_beats_global_ratio_baseline(spark, data_dir):
    samples = sorted(run_duckdb_query(FORECAST_SAMPLES_SQL, data_dir).fetchall())
    train = np.array([sample[3:] for sample in samples if sample[1] < date(2020, 1, 1)])
    result = values(forecasts.next_week_audience_forecast(spark, data_dir))
    assert [row[:5] for row in result] == [
        sample for sample in samples if sample[1] >= date(2020, 1, 1)
    ]
    assert all(0 <= row[5] < float("inf") for row in result)
    if len(train) >= 1000:
        audience, next_audience, predicted = np.array([row[3:] for row in result]).T
        ratio = train[:, 1].sum() / train[:, 0].sum()
        assert (
            np.abs(predicted - next_audience).mean()
            < np.abs(ratio * audience - next_audience).mean()
        )


def test_forecast_handles_extreme_audience_values(spark):
    rows = [
        make_entry(week_number, 1, week_number, "A", 2**62)
        for week_number in range(50, 56)
    ]
    forecast_df = forecast_next_week(
        make_df(spark, rows, CHART_ENTRIES), date(2020, 1, 1)
    )
    assert values(forecast_df, "predicted_audience") == [(2.0**62,)]


def test_forecast_has_no_lookahead_bias(spark):
    weekly_df = select_first_arrivals(inputs.chart_entries(spark, sample_dir("sf0.01")))
    up_to_cutoff = col("week_start") <= date(2020, 3, 2)
    perturbed_df = weekly_df.withColumn(
        "audience", col("audience") * when(up_to_cutoff, 1).otherwise(3)
    )
    expected, actual = (
        forecast_next_week(df, date(2020, 1, 1)).where(up_to_cutoff)
        for df in (weekly_df, perturbed_df)
    )
    assert values(expected.drop("next_audience")) == values(
        actual.drop("next_audience")
    )


def make_forecast_samples(spark, train_samples, test_samples):
    """Train on 2019 samples and return the predicted audience for each 2020 sample.

    Each sample is an (audience, screens, next audience) tuple and gets its own area within its year.
    """
    rows = [
        make_entry(
            area_id,
            1,
            first_week + week_offset,
            "A",
            audience,
            area_id=area_id,
            screens=screens,
        )
        for first_week, samples in ((10, train_samples), (60, test_samples))
        for area_id, (current_audience, screens, next_audience) in enumerate(samples)
        for week_offset, audience in enumerate((current_audience, next_audience))
    ]
    forecast_df = forecast_next_week(
        make_df(spark, rows, CHART_ENTRIES), date(2020, 1, 1)
    )
    return [
        predicted
        for _, predicted in values(forecast_df, "area_id", "predicted_audience")
    ]


def test_forecast_learns_sixfold_growth(spark):
    assert make_forecast_samples(
        spark, [(n, 2, 6 * n) for n in range(1, 1201)], [(350, 2, 2100)]
    ) == [2100]


def test_training_samples_are_weighted_by_audience(spark):
    large_halving_samples = [(10**9, 10**7, 10**9 // 2)] * 30
    small_doubling_samples = [(2 * 10**6, 2 * 10**4, 4 * 10**6)] * 300
    assert make_forecast_samples(
        spark, large_halving_samples + small_doubling_samples, [(1000, 10, 0)]
    ) == [500]


def test_small_segments_shrink_towards_global_holdover_ratio(spark):
    steady_samples = [(1000, 10, 1000)] * 500
    high_occupancy_samples = [(1000, 1, 3000)] * 20
    low_occupancy_samples = [(1000, 100, 200)] * 60
    test_samples = [(1000, 10, 0), (1000, 1, 0), (1000, 100, 0)]
    assert make_forecast_samples(
        spark,
        steady_samples + high_occupancy_samples + low_occupancy_samples,
        test_samples,
    ) == pytest.approx([1000, 2000, 400])


def test_screens_model_fits_linear_data_exactly(spark):
    rows = [
        make_totals_row(
            20191 + (n >= 1200), f"Film {n}", sales=7001 * n + 2**40, screens=13 * n + 5
        )
        for n in range(1250)
    ]
    result = predict_latest_period(
        make_df(spark, rows, STORED_TOTALS), make_df(spark, [], FILM_CATALOG)
    )
    assert (
        max(abs(row.predicted_screens - row.screens) for row in result.collect()) < 1e-6
    )


def test_screens_model_learns_from_rare_genres(spark):
    def screens_for_genre(genre):
        return 1000 if genre >= 30 else 10

    films = [
        {"item_id": str(genre), "genres": [f"Genre {genre}"]} for genre in range(36)
    ]
    rows = [
        make_totals_row(
            20192 - bool(i),
            f"{genre}-{i}",
            item_id=str(genre),
            screens=screens_for_genre(genre),
        )
        for genre in range(36)
        for i in range(5 if genre >= 30 else 40)
    ]
    result = predict_latest_period(
        make_df(spark, rows, STORED_TOTALS), make_df(spark, films, FILM_CATALOG)
    )
    rare_genre_predictions = [
        row.predicted_screens for row in result.collect() if row.screens == 1000
    ]
    assert np.median(rare_genre_predictions) == pytest.approx(1000, rel=0.01)
