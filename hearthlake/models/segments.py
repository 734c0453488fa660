"""Cluster localities into market segments by price level, home size and ready-to-move share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    struct,
)

from hearthlake.plans import derive
from hearthlake.plans.current import LOCALITY_KEYS
from hearthlake.plans.marts import MIN_BENCHMARK_LISTINGS
from hearthlake.storage.scratch import checkpoint_dataframe

FEATURES = ("avg_rate", "avg_area", "ready_share")

_MAX_STARTS = 10


def locality_profiles(listings: DataFrame) -> DataFrame:
    """Compute the mean rate, mean area and ready-to-move share of each known locality with enough benchmark rates."""
    with_rates = listings.withColumns(derive.price_rates()).filter(
        isnotnull("benchmark_price_per_sqft")
        & (col("locality_name") != derive.UNKNOWN_LOCALITY)
    )
    profiles = with_rates.groupBy(*LOCALITY_KEYS).agg(
        count("*").alias("listings"),
        avg("benchmark_price_per_sqft").alias("avg_rate"),
        avg("covered_area_sqft").alias("avg_area"),
        avg((derive.possession_category() == derive.READY_TO_MOVE).cast("int")).alias(
            "ready_share"
        ),
    )
    return profiles.filter(col("listings") >= MIN_BENCHMARK_LISTINGS).drop("listings")


def market_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each locality's k-means `segment`, numbered from 1 by ascending mean rate.

    Features are standardised first. The result has `num_segments` segments unless there are fewer distinct profiles.
    """
    points = _standardise_features(checkpoint_dataframe(profiles))
    num_clusters = points.select("point").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return points.drop("point").withColumn("segment", lit(1))
    # Random initialisation can miss a cluster when there are few distinct points, so retry with more init steps.
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            featuresCol="point",
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=1e-3,
        )
        clustered = kmeans.fit(points).transform(points)
        mean_rates = clustered.groupBy("prediction").agg(avg("avg_rate").alias("rate"))
        sorted_clusters = mean_rates.orderBy("rate", "prediction").take(num_clusters)
        if len(sorted_clusters) == num_clusters:
            segment = array_position(
                lit([row.prediction for row in sorted_clusters]), col("prediction")
            )
            return clustered.select(
                *profiles.columns, segment.cast("int").alias("segment")
            )
    raise RuntimeError(
        f"{_MAX_STARTS} starts of k-means left one of {num_clusters} segments empty."
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = (
        # Treat a feature as constant if its standard deviation is within floating-point error.
        (
            (col(name) - mean) / stddev
            if stddev and stddev > abs(mean) * 1e-12
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats)
    )
    return profiles.withColumn("point", array_to_vector(array(*scaled)))
