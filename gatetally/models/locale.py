"""Prediction of a login's state from its device, user and network.

Training counts logins by state for every value of each feature. A login is then assigned the state
of its most reliable feature. Guest accounts and mobile carrier networks appear across the country,
so any feature value seen in only one state takes precedence over them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import timestamp_literal, parse_epoch_micros
from gatetally.operators.joins import HotKeys, lookup_join
from gatetally.operators.logins import with_on_map, deduplicate_messages
from gatetally.sources.scratch import materialize
from gatetally.sources.topics import POSITION_COLUMNS

_FEATURE_COLUMNS = ("device_id", "user_id", "network")

# Matches an IPv4 /16 or IPv6 /48 prefix at the start of the string.
_NETWORK_PREFIX_PATTERN = (
    r"^\s*(\d{1,3}\.\d{1,3}(?=\.)|[0-9a-f]{1,4}:[0-9a-f]{0,4}:[0-9a-f]{0,4})"
)


def extract_network_prefix(ip: Column) -> Column:
    """Return an IP address's network prefix, or null if the string does not start with one."""
    return F.nullif(
        F.regexp_extract(F.lower(ip), _NETWORK_PREFIX_PATTERN, 1), F.lit("")
    )


def predict_locales(
    logins: DataFrame, states: DataFrame, train_before: str
) -> DataFrame:
    """Train on logins with a known state before ``train_before`` and predict it for all others.

    ``known_locale`` holds the true state, where available, for evaluating accuracy.
    """
    features = (
        with_on_map(logins, states)
        .withColumn("network", extract_network_prefix(F.col("ip")))
        .withColumn("known_locale", F.when(F.col("on_map"), F.col("locale")))
    )
    is_training = F.col("on_map") & (
        F.col("login_time") < timestamp_literal(parse_epoch_micros(train_before))
    )
    state_lookup = materialize(
        _fit_state_lookup(
            deduplicate_messages(
                features.filter(is_training), "known_locale", *_FEATURE_COLUMNS
            )
        )
    )

    to_predict = enriched = materialize(
        deduplicate_messages(
            features.filter(~is_training), "known_locale", *_FEATURE_COLUMNS
        )
    )
    for feature in _FEATURE_COLUMNS:
        lookup = state_lookup.filter(F.col("clue") == feature).select(
            F.col("value").alias(feature),
            F.struct("reliability", "state").alias(f"by_{feature}"),
        )
        enriched = lookup_join(
            enriched, lookup, [feature], "left", HotKeys.of(to_predict, feature)
        )
    best_state = F.greatest(*(f"by_{feature}" for feature in _FEATURE_COLUMNS))["state"]
    predicted = F.coalesce(best_state, _most_frequent_state(state_lookup, states))
    return enriched.select(
        *POSITION_COLUMNS, "known_locale", predicted.alias("predicted_locale")
    )


def _fit_state_lookup(training_data: DataFrame) -> DataFrame:
    """Return each feature value's top ``state`` and its share, smoothed to penalise low counts."""
    state_counts = (
        training_data.unpivot("known_locale", list(_FEATURE_COLUMNS), "clue", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("clue", "value", "known_locale")
        .count()
    )
    return state_counts.groupBy("clue", "value").agg(
        F.max(F.struct("count", "known_locale"))["known_locale"].alias("state"),
        F.max("count").alias("logins"),
        (F.max("count") / (F.sum("count") + 0.5)).alias("reliability"),
    )


def _most_frequent_state(state_lookup: DataFrame, states: DataFrame) -> Column:
    """Return a fallback state for unmatched logins, even if the lookup is empty."""
    candidates = states.select(
        F.col("state_code").alias("state"), F.lit(0).alias("logins")
    )
    totals = (
        state_lookup.select("state", "logins")
        .unionByName(candidates)
        .groupBy("state")
        .agg(F.sum("logins").alias("logins"))
    )
    return totals.agg(F.max(F.struct("logins", "state"))["state"]).scalar()
