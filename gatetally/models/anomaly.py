"""Login anomaly scoring against a per-account baseline.

An account's history gives a distribution for each feature (time of day, locale, device). A login's
score for a feature is the surprisal of its value, in bits, minus the entropy of that distribution.
A new device therefore scores high on an account that has only ever used one, and low on a guest
account that has used thousands.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.fields import UNKNOWN_LOCALE
from gatetally.functions.measures import zero_if_null
from gatetally.functions.times import floor_div, hour_of_day
from gatetally.operators.joins import HotKeys, lookup_join, prune_lookup
from gatetally.operators.logins import filter_has_user, deduplicate_messages
from gatetally.sources.scratch import materialize
from gatetally.sources.topics import POSITION_COLUMNS

PROFILE_FEATURES = ("hour", "locale", "device")
FEATURE_VALUE_KEY = ("user_id", "trait", "value")

# Reached when two features have unseen values on an account with about eight consistent logins.
ALERT_THRESHOLD_BITS = 8.0

SCORE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, user_id string, login_time timestamp, "
    "known_logins bigint, hour_bits double, locale_bits double, device_bits double, "
    "score double, unusual boolean"
)


@dataclass(frozen=True)
class BehaviourBaseline:
    """Login counts per account, feature and value (``values``) and their rollup (``accounts``)."""

    values: DataFrame
    accounts: DataFrame


def _feature_values() -> dict[str, Column]:
    """Return an expression for each feature, which is null when the value is unknown."""
    return {
        "hour": floor_div(hour_of_day(F.col("login_time")), 4).cast("string"),
        "locale": F.nullif(F.col("locale"), F.lit(UNKNOWN_LOCALE)),
        "device": F.col("device_id"),
    }


def count_feature_values(logins: DataFrame) -> DataFrame:
    """Count logins per account, feature and value, for :attr:`BehaviourBaseline.values`."""
    feature_cols = [
        value.alias(feature) for feature, value in _feature_values().items()
    ]
    features = deduplicate_messages(filter_has_user(logins), "user_id", *feature_cols)
    return (
        features.unpivot("user_id", list(PROFILE_FEATURES), "trait", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*FEATURE_VALUE_KEY)
        .agg(F.count("*").alias("logins"))
    )


def summarise_accounts(value_counts: DataFrame) -> DataFrame:
    """Compute each feature's login count and entropy, for :attr:`BehaviourBaseline.accounts`."""
    aggregates = []
    for feature in PROFILE_FEATURES:
        logins = F.when(F.col("trait") == feature, F.col("logins"))
        entropy = F.log2(F.sum(logins)) - F.sum(logins * F.log2(logins)) / F.sum(logins)
        aggregates += [
            F.sum(logins).alias(f"{feature}_logins"),
            entropy.alias(f"{feature}_entropy"),
        ]
    return value_counts.groupBy("user_id").agg(*aggregates)


def score_logins(
    logins: DataFrame,
    baseline: BehaviourBaseline,
    alert_bits: float = ALERT_THRESHOLD_BITS,
) -> DataFrame:
    """Score each login in bits, per feature and in total. Accounts without history score 0."""
    feature_cols = [
        value.alias(feature) for feature, value in _feature_values().items()
    ]
    features = logins.select(*POSITION_COLUMNS, "user_id", "login_time", *feature_cols)
    user_key = ["user_id"]
    hot_keys = HotKeys.of_each(
        features, [user_key, *([*user_key, feature] for feature in PROFILE_FEATURES)]
    )
    lookup_keys = features.unpivot("user_id", list(PROFILE_FEATURES), "trait", "value")
    value_counts = materialize(
        prune_lookup(baseline.values, lookup_keys, FEATURE_VALUE_KEY)
    )
    enriched = lookup_join(
        features,
        prune_lookup(baseline.accounts, features, user_key),
        user_key,
        "left",
        hot_keys,
    )
    for feature in PROFILE_FEATURES:
        renames = {"value": feature, "logins": f"{feature}_seen"}
        lookup = (
            value_counts.filter(F.col("trait") == feature)
            .drop("trait")
            .withColumnsRenamed(renames)
        )
        enriched = lookup_join(enriched, lookup, [*user_key, feature], "left", hot_keys)

    def score_feature(feature: str) -> Column:
        probability = (zero_if_null(f"{feature}_seen") + 0.5) / (
            F.col(f"{feature}_logins") + 1
        )
        excess_bits = -F.log2(probability) - F.col(f"{feature}_entropy")
        bits_if_known = F.when(F.col(feature).isNotNull(), excess_bits)
        return F.round(F.greatest(bits_if_known, F.lit(0.0)), 4)

    score = F.round(sum(F.col(f"{feature}_bits") for feature in PROFILE_FEATURES), 4)
    return enriched.select(
        *POSITION_COLUMNS,
        "user_id",
        "login_time",
        zero_if_null("hour_logins").alias("known_logins"),
        *(
            score_feature(feature).alias(f"{feature}_bits")
            for feature in PROFILE_FEATURES
        ),
    ).withColumns({"score": score, "unusual": score >= alert_bits})
