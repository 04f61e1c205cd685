"""Models trained on earlier archive data, with later data held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.models.forecast import forecast_week
from gatetally.models.locale import predict_locales
from gatetally.models.returns import predict_returns
from gatetally.models.segments import segment_users
from gatetally.plans.stored_run import read_archived_logins
from gatetally.sources.datasets import read_states


def state_login_forecast(
    spark: SparkSession, data_dir: str, start: str = "2025-11-03"
) -> DataFrame:
    """Return forecast and actual hourly logins per state for the week beginning at ``start``."""
    return forecast_week(
        read_archived_logins(spark, data_dir), read_states(spark, data_dir), start
    )


def user_habit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their login times."""
    return segment_users(read_archived_logins(spark, data_dir))


def user_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-27"
) -> DataFrame:
    """Predict which users return within two weeks of ``cutoff`` and include actual outcomes."""
    return predict_returns(read_archived_logins(spark, data_dir), cutoff)


def locale_prediction(
    spark: SparkSession, data_dir: str, train_before: str = "2025-11-03"
) -> DataFrame:
    """Predict the state for logins missing one and for all logins on or after ``train_before``."""
    logins = read_archived_logins(spark, data_dir)
    return predict_locales(logins, read_states(spark, data_dir), train_before)
