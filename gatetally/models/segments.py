"""K-means segmentation of users by login time."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import floor_div, hour_of_week
from gatetally.operators.logins import filter_has_user, deduplicate_messages
from gatetally.sources.scratch import materialize

_BLOCKS_PER_DAY = 6
_SHARE_COLUMNS = (
    *(f"block_{block}_share" for block in range(_BLOCKS_PER_DAY)),
    "weekend_share",
)
_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 8


def build_activity_profiles(logins: DataFrame) -> DataFrame:
    """Compute each user's share of logins per four-hour block of the day and at weekends."""
    slot = F.col("slot")
    deduplicated = deduplicate_messages(
        filter_has_user(logins), "user_id", hour_of_week("login_time").alias("slot")
    )
    block_conditions = [
        floor_div(slot % 24, 24 // _BLOCKS_PER_DAY) == block
        for block in range(_BLOCKS_PER_DAY)
    ]
    return deduplicated.groupBy("user_id").agg(
        F.count("*").alias("logins"),
        *(
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in zip(
                _SHARE_COLUMNS, [*block_conditions, slot >= 5 * 24]
            )
        ),
    )


def segment_users(logins: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Assign each user the zero-based ``segment`` whose centroid is nearest to their profile."""
    profiles = materialize(build_activity_profiles(logins))
    distances = [
        _squared_distance(centroid)
        for centroid in _fit_centroids(profiles, segments, seed)
    ]
    nearest_index = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
    )
    return profiles.select(
        "user_id", "logins", "weekend_share", nearest_index.cast("int").alias("segment")
    )


def _fit_centroids(profiles: DataFrame, segments: int, seed: int) -> list[list[float]]:
    profile = F.array(*_SHARE_COLUMNS)
    user_count, profiles_differ = profiles.agg(
        F.count("*"), F.min(profile) != F.max(profile)
    ).first()
    if not profiles_differ:
        return [[0.0] * len(_SHARE_COLUMNS)]
    # K-means initialisation depends on partitioning, so derive that from the data alone.
    num_partitions = max(math.ceil(user_count / _PROFILES_PER_TASK), _MIN_TASKS)
    features = (
        profiles.repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .select(array_to_vector(profile).alias("features"))
    )
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-4).fit(features)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(_SHARE_COLUMNS, centroid)
    )
