"""Predict a title's screen-weeks from its audience, sales, run length and genres."""

from fractions import Fraction
from itertools import product

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
)

from reeltally.sources.scratch import checkpoint

_RIDGE_PENALTY = 1e-4
_GENRE_BUCKETS = 512


def predict_latest_period(totals: DataFrame, films: DataFrame) -> DataFrame:
    """Train on earlier periods and return ``predicted_screens`` for every row of the latest period.

    Screens grow sublinearly with audience, so the model is a log-log ridge regression. Genres are encoded
    with feature hashing, so any number of them is supported. Falls back to a linear regression on sales if
    that baseline does at least as well on the training set.
    """
    latest_period = totals.agg(F.max("period")).first()[0]
    is_training = col("period") < lit(latest_period)
    hash_genre_sql = f"genre -> pmod(hash(genre), {_GENRE_BUCKETS})"
    buckets = expr(
        f"array_distinct(transform(array_compact(coalesce(genres, array())), {hash_genre_sql})) AS buckets"
    )
    dataset = checkpoint(
        totals.join(films, "item_id", "left").select(
            "period",
            "title",
            "screens",
            "sales",
            "audience",
            _numeric_features().alias("measured"),
            buckets,
        )
    )
    prediction = _select_best_predictor(dataset.filter(is_training))
    return dataset.filter(~is_training).select(
        "period", "title", "screens", prediction.alias("predicted_screens")
    )


def _numeric_features() -> Column:
    days_since_release = "datediff(last_week, open_date)"
    days_on_chart = f"least({days_since_release} + 6, datediff(last_week + 3, trunc(last_week + 3, 'quarter')))"
    feature_exprs = [
        _log1p_sql("audience"),
        f"pow({_log1p_sql('audience')}, 2)",
        _log1p_sql("sales"),
        _log1p_sql("audience_cum"),
        _log1p_sql(f"{days_on_chart} DIV 7 + 1"),
        _log1p_sql(f"{days_since_release} / 7"),
        "double(open_date IS NULL)",
    ]
    return expr(f"array({', '.join(feature_exprs)})")


def _select_best_predictor(training: DataFrame) -> Column:
    linear_prediction = _fit_linear_model(training)
    if linear_prediction is None:
        return lit(None).cast("double")
    ridge_prediction = _fit_log_ridge_model(training)
    linear_mae, ridge_mae = training.agg(
        *(avg(F.abs(p - col("screens"))) for p in (linear_prediction, ridge_prediction))
    ).first()
    return ridge_prediction if ridge_mae < linear_mae else linear_prediction


def _fit_linear_model(training: DataFrame) -> Column | None:
    """Fit a least-squares line from exact sums, so it is deterministic without rounding. Return None for empty input."""
    terms = [
        ("sales", "1L"),
        ("screens", "1L"),
        ("sales", "sales"),
        ("sales", "screens"),
    ]
    n, *partial_sums = training.agg(
        count("*"), *(_split_product_sums(*term) for term in terms)
    ).first()
    if n == 0:
        return None
    sum_x, sum_y, sum_xx, sum_xy = (
        sum(int(part) << shift for part, shift in zip(sums, (64, 32, 32, 0)))
        for sums in partial_sums
    )
    slope = Fraction(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x or 1)
    return greatest(
        float((sum_y - slope * sum_x) / n) + float(slope) * col("sales"), lit(0.0)
    )


def _split_product_sums(a: str, b: str) -> Column:
    """Sum ``a * b`` as four partial products of 32-bit halves, since full products could overflow a DECIMAL."""
    halves = (
        [f"decimal(shiftright({name}, 32))", f"decimal({name} & {2**32 - 1})"]
        for name in (a, b)
    )
    return array(
        *(
            expr(f"sum(CAST({left} * {right} AS DECIMAL(38)))")
            for left, right in product(*halves)
        )
    )


def _fit_log_ridge_model(training: DataFrame) -> Column:
    # Weight wide releases more heavily, since the same relative error is a larger absolute error for them.
    examples = training.select(
        array_to_vector(col("measured")).alias("measured"),
        col("buckets").cast("array<string>"),
        expr(f"{_log1p_sql('screens')} AS label"),
        expr("sqrt(greatest(audience, 1)) AS weight"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(bucket) for bucket in range(_GENRE_BUCKETS)], "buckets", "genres"
    )
    assembler = VectorAssembler(inputCols=["genres", "measured"], outputCol="features")
    ridge = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = ridge.fit(assembler.transform(vectorizer.transform(examples)))

    weights = [_reduce_precision(weight) for weight in model.coefficients.toArray()]
    genre_weights = expr(
        f"array({', '.join(f'{weight:e}' for weight in weights[:_GENRE_BUCKETS])})"
    )
    log_screens = aggregate(
        "buckets",
        lit(_reduce_precision(model.intercept)),
        lambda acc, bucket: acc + genre_weights[bucket],
    )
    for index, weight in enumerate(weights[_GENRE_BUCKETS:]):
        log_screens += weight * col("measured")[index]
    return least(expm1(greatest(log_screens, lit(0.0))), lit(2.0**63))


def _reduce_precision(weight: float) -> float:
    """Round to six significant digits so partition-dependent floating-point error does not change predictions."""
    return float(f"{weight:.5e}")


def _log1p_sql(value: str) -> str:
    """Return SQL for ``log(1 + value)``, treating negative and null values as 0."""
    return f"log1p(greatest({value}, 0))"
