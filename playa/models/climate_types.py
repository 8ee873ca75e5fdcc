"""Cluster counties by climate so that drought can be compared across counties with similar weather."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.functions.statistics import has_variance
from playa.scratch import cached, materialize

MIN_OBSERVED_DAYS = 300

_CLIMATE_FEATURES = {
    "mean_temperature": "avg(temperature_average)",
    "temperature_spread": "stddev_pop(temperature_average)",
    "mean_precipitation": "avg(precipitation)",
    "mean_wind": "avg(wind_speed)",
}
_MAX_ABS_FEATURE_VALUE = 1e150
_MAX_ITERATIONS = 5000


def compute_climate_features(
    weather_df: DataFrame, min_days: int = MIN_OBSERVED_DAYS
) -> DataFrame:
    """Compute four climate features per county with at least ``min_days`` of temperature, rain and wind data."""
    observed_days = F.expr(
        "least(count(temperature_average), count(precipitation), count(wind_speed)) AS days"
    )
    return (
        weather_df.groupBy("county_name")
        .agg(
            observed_days,
            *(F.expr(sql).alias(name) for name, sql in _CLIMATE_FEATURES.items()),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_climates(
    climates_df: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised features, numbering clusters from coldest to warmest.

    K-means can converge to a poor local optimum, so several seeds run concurrently and the lowest-cost model is kept.
    """
    climates_df = materialize(climates_df)
    z_scores = _standardize_features(climates_df)
    if not z_scores:
        return climates_df.withColumn("cluster_id", F.lit(0))
    with cached(
        climates_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    ) as train_df:
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=5,
                tol=1e-9,
                maxIter=_MAX_ITERATIONS,
            )
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            train_df.sparkSession,
            *(partial(kmeans.fit, train_df) for kmeans in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(f"k-means did not settle in {_MAX_ITERATIONS} steps")
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(train_df).select(
        *climates_df.columns, ranks[F.col("prediction")].alias("cluster_id")
    )


def _standardize_features(climates_df: DataFrame) -> list[Column]:
    """Return a z-score column for each non-constant feature. Non-finite values are imputed with the mean."""
    features = [
        F.when(F.abs(name) < _MAX_ABS_FEATURE_VALUE, F.col(name))
        for name in _CLIMATE_FEATURES
    ]
    means, stddevs = climates_df.agg(
        F.array(*map(F.avg, features)),
        F.array(*(F.when(has_variance(col), F.stddev_pop(col)) for col in features)),
    ).first()
    return [
        F.zeroifnull((col - mean) / stddev)
        for col, mean, stddev in zip(features, means, stddevs, strict=True)
        if stddev
    ]
