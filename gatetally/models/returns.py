"""User retention prediction using logistic regression on login recency and frequency.

The model is trained with the cutoff shifted back by one horizon, where the labels are known, so
no data from the cutoff onward leaks into training or scoring.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.measures import sum_or_zero
from gatetally.functions.times import (
    DAY,
    floor_div,
    timestamp_literal,
    parse_epoch_micros,
)
from gatetally.operators.logins import filter_has_user, deduplicate_messages
from gatetally.sources.scratch import materialize

# Age at which a day gets a quarter of today's weight in a user's activity rate.
_DECAY_DAYS = 180


def predict_returns(
    logins: DataFrame, cutoff: str, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` logs in within the horizon.

    ``returned`` is the actual outcome, limited to the period that ``logins`` covers.
    """
    cutoff_micros = parse_epoch_micros(cutoff)
    day = F.col("day")
    logins_in_range = filter_has_user(logins).filter(
        F.col("login_time") < timestamp_literal(cutoff_micros + horizon_days * DAY)
    )
    days_from_cutoff = floor_div(
        F.unix_micros("login_time") - cutoff_micros, DAY
    ).alias("day")
    daily_counts = (
        deduplicate_messages(logins_in_range, "user_id", days_from_cutoff)
        .groupBy("user_id", "day")
        .count()
    )
    users = daily_counts.groupBy("user_id").agg(
        sum_or_zero("count", where=day < 0).alias("past_logins"),
        F.bool_or(day >= 0).alias("returned"),
        F.array(*_build_features(as_of=0)).alias("features"),
        F.bool_or(day < -horizon_days).alias("known_earlier"),
        F.bool_or(day.between(-horizon_days, -1)).alias("returned_earlier"),
        F.array(*_build_features(as_of=-horizon_days)).alias("features_earlier"),
    )
    users = materialize(users.filter(F.col("past_logins") > 0))

    intercept, weights = _fit_model(
        users.filter("known_earlier").select(
            array_to_vector("features_earlier").alias("features"),
            F.col("returned_earlier").cast("double").alias("label"),
        )
    )
    log_odds = sum(
        (F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("return_probability")
    return users.select("user_id", "past_logins", "returned", probability)


def _build_features(as_of: int) -> list[Column]:
    """Build recency and frequency aggregates over a user's active days before ``as_of``.

    Uses rates and recent counts because cumulative totals would drift between training and
    scoring. The full history is included, with time decay applied to older days.
    """

    def decay(age: Column) -> Column:
        return _DECAY_DAYS / (_DECAY_DAYS + age)

    age = F.when(F.col("day") < as_of, as_of - F.col("day"))
    recency_days = F.min(age)
    # Weighted active days divided by all weighted days from first login to a week after the last.
    weighted_span = _DECAY_DAYS * (decay(recency_days - 7) - decay(F.max(age)))
    days_per_week = 7 * F.round(F.sum(decay(age) ** 2) / weighted_span, 9)
    # Expected active days since the last login, at the user's previous activity rate.
    days_missed = (recency_days - 1) * days_per_week / 7
    return [
        F.log1p(x)
        for x in (recency_days, days_per_week, days_missed, F.count_if(age <= 14))
    ]


def _fit_model(training_data: DataFrame) -> tuple[float, list[float]]:
    """Fit the intercept and weights, rounded to six decimals to remove summation-order noise."""
    n_returned, n_churned = training_data.agg(
        *(F.count_if(F.col("label") == v) for v in (1, 0))
    ).first()
    if not n_returned or not n_churned:
        return math.log((n_returned + 1) / (n_churned + 1)), []
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
        training_data
    )
    return round(model.intercept, 6), [round(float(w), 6) for w in model.coefficients]
