"""Track each user's locale across consecutive logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions.fields import UNKNOWN_LOCALE, locale_or_unknown
from gatetally.functions.times import SECOND, duration_micros, floor_div, micros_between
from gatetally.operators.joins import HotKeys
from gatetally.operators.logins import (
    LOGIN_ORDER,
    filter_by_states,
    with_on_map,
    filter_has_user,
    deduplicate_messages,
)
from gatetally.operators.ordered import (
    Ordering,
    apply_per_key,
    with_preceding_max,
    with_previous_row,
)
from gatetally.sources.topics import POSITION_COLUMNS


def get_locale_transitions(logins: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Return logins whose locale differs from that of the user's previous login."""

    def find_transitions(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged = with_previous_row(df, ordering, "locale", "login_time")
        return lagged.filter(F.col("previous.locale") != F.col("locale")).select(
            *POSITION_COLUMNS,
            "user_id",
            "login_time",
            F.col("previous.locale").alias("from_state"),
            F.col("locale").alias("to_state"),
            micros_between(F.col("previous.login_time"), F.col("login_time")).alias(
                "gap_micros"
            ),
        )

    return apply_per_key(logins, "user_id", LOGIN_ORDER, hot_users, find_transitions)


def build_state_transition_matrix(logins: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the transition count, distinct users and mean time gap for each pair of states."""
    user_logins = filter_has_user(logins)
    deduplicated = deduplicate_messages(
        filter_by_states(user_logins, states), "user_id", "locale", "login_time"
    )
    return (
        get_locale_transitions(deduplicated, HotKeys.of(user_logins, "user_id"))
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("user_id").alias("users"),
            F.avg(F.col("gap_micros") / SECOND).alias("mean_gap_seconds"),
        )
    )


def fill_unknown_locales(
    logins: DataFrame, states: DataFrame, max_age: str = "7 days"
) -> DataFrame:
    """Return unknown-locale logins, forward-filled with the user's last state within ``max_age``."""
    is_unknown = F.col("locale") == UNKNOWN_LOCALE

    def with_last_known_locale(df: DataFrame, ordering: Ordering) -> DataFrame:
        known_login = F.when(~is_unknown, F.struct(*LOGIN_ORDER, "locale"))
        return with_preceding_max(df, ordering, donor=known_login).filter(is_unknown)

    user_logins = filter_has_user(logins)
    relevant_logins = with_on_map(user_logins, states).filter(
        is_unknown | F.col("on_map")
    )
    deduplicated = deduplicate_messages(
        relevant_logins, "user_id", "locale", "login_time", is_unknown.alias("unknown")
    )
    # Known locales sort first on timestamp ties, so they count as preceding rows.
    order_by = ["login_time", "unknown", *POSITION_COLUMNS]
    with_last_known = apply_per_key(
        deduplicated,
        "user_id",
        order_by,
        HotKeys.of(user_logins, "user_id"),
        with_last_known_locale,
    )
    anonymous_logins = deduplicate_messages(
        logins.filter(is_unknown & F.col("user_id").isNull())
    )

    age_micros = micros_between(F.col("donor.login_time"), F.col("login_time"))
    is_recent = age_micros <= duration_micros(max_age)
    return with_last_known.unionByName(
        anonymous_logins, allowMissingColumns=True
    ).select(
        *POSITION_COLUMNS,
        "user_id",
        locale_or_unknown(F.when(is_recent, F.col("donor.locale"))).alias(
            "filled_locale"
        ),
        F.when(is_recent, floor_div(age_micros, SECOND)).alias("age_seconds"),
    )
