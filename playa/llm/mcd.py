"""Robust per-group mean and covariance estimation with the minimum covariance determinant (MCD).

The MCD estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant, so
outliers cannot mask themselves by inflating it. It is computed with the concentration steps of Rousseeuw and Van
Driessen (1999) and then reweighted. Large groups are hash-partitioned into blocks whose fits are pooled, so every
vector is used without any task having to hold the whole group.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.scratch import materialize

BLOCK_ROWS = 2000
SUPPORT_FRACTION = 0.75

_INLIER_QUANTILE = 0.975
_MAD_TO_STDDEV = 1.4826


def fit_groups(
    points: DataFrame,
    min_stds: Sequence[float],
    min_rows: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit ``centre`` and ``whitening`` for each ``group`` with at least ``min_rows`` distinct ``vector`` values.

    Vectors are deduplicated so that duplicates cannot dominate the estimate. The squares of ``min_stds`` are added to
    the covariance diagonal, which keeps the matrix invertible when most vectors share a value in some dimension.
    """
    ridge = np.diag(np.square(min_stds))
    num_dims = len(min_stds)

    def compute_inlier_moments(block: pd.DataFrame) -> pd.DataFrame:
        inliers = mcd_inliers(np.unique(np.stack(block["vector"]), axis=0), ridge)
        augmented = np.column_stack([np.ones(len(inliers)), inliers])
        return pd.DataFrame(
            {
                "group": [block["group"].iloc[0]],
                "moments": [(augmented.T @ augmented).ravel()],
            }
        )

    def fit_pooled(pooled_moments: pd.Series) -> pd.DataFrame:
        fits = [
            _fit_from_moments(moments.reshape(num_dims + 1, -1), ridge)
            for moments in pooled_moments
        ]
        return pd.DataFrame(fits, columns=["centre", "whitening"])

    points = materialize(points.select("group", "vector").distinct())
    counts = materialize(
        points.groupBy("group").count().where(F.col("count") >= min_rows)
    )
    sums = F.array(*(F.sum(F.col("moments")[i]) for i in range((num_dims + 1) ** 2)))
    return (
        points.join(counts, "group")
        .select(
            "group",
            "vector",
            F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / block_rows)).alias(
                "block"
            ),
        )
        .groupBy("group", "block")
        .applyInPandas(compute_inlier_moments, points.toDF("group", "moments").schema)
        .groupBy("group")
        .agg(
            F.pandas_udf(
                fit_pooled, "centre array<double>, whitening array<array<double>>"
            )(sums).alias("fit")
        )
        .select("group", "fit.*")
    )


def mahalanobis(vector: Column, centre: Column, whitening: Column) -> Column:
    offset = F.zip_with(vector, centre, lambda value, mean: value - mean)
    whitened = F.transform(
        whitening,
        lambda row: _array_sum(
            F.zip_with(row, offset, lambda left, right: left * right)
        ),
    )
    return F.sqrt(_array_sum(F.transform(whitened, lambda value: value * value)))


def mcd_inliers(vectors: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the vectors inside the standard 97.5 percent tolerance ellipsoid of the MCD estimate."""
    subset = mcd_subset(vectors, ridge)
    covariance = (
        _covariance(subset) * _consistency_factor(SUPPORT_FRACTION, len(ridge)) + ridge
    )
    distances = _squared_distances(vectors, subset.mean(axis=0), covariance)
    return vectors[distances <= chi_square_quantile(_INLIER_QUANTILE, len(ridge))]


def mcd_subset(vectors: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the lowest-determinant ``SUPPORT_FRACTION`` subset found from three deterministic initial estimates."""
    median = np.median(vectors, axis=0)
    scale = np.sqrt(
        (_MAD_TO_STDDEV * np.median(np.abs(vectors - median), axis=0)) ** 2
        + np.diag(ridge)
    )
    starts = [
        (median, np.diag(scale**2)),
        (median, _covariance(np.tanh((vectors - median) / scale) * scale) + ridge),
        (vectors.mean(axis=0), _covariance(vectors) + ridge),
    ]
    return min(
        (_run_concentration_steps(vectors, *start, ridge) for start in starts),
        key=lambda result: result[0],
    )[1]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor by which the central ``fraction`` of a normal sample underestimates the full covariance."""
    return fraction / _wilson_hilferty_distribution(dof + 2).cdf(
        (chi_square_quantile(fraction, dof) / (dof + 2)) ** (1 / 3)
    )


def _run_concentration_steps(
    vectors: np.ndarray, centre: np.ndarray, covariance: np.ndarray, ridge: np.ndarray
) -> tuple[float, np.ndarray]:
    """Refit on the nearest vectors until the determinant stops decreasing. A step never increases it."""
    size = math.ceil(SUPPORT_FRACTION * len(vectors))
    best = (math.inf, vectors)
    while True:
        subset = vectors[
            np.sort(
                np.argpartition(
                    _squared_distances(vectors, centre, covariance), size - 1
                )[:size]
            )
        ]
        centre = subset.mean(axis=0)
        covariance = _covariance(subset) + ridge
        log_det = np.linalg.slogdet(covariance)[1]
        if not log_det < best[0]:
            return best
        best = (log_det, subset)


def _fit_from_moments(moments: np.ndarray, ridge: np.ndarray) -> tuple[list, list]:
    """Return the centre and whitening matrix. ``moments`` sums the outer products of inliers augmented as [1, x]."""
    means = moments / moments[0, 0]
    centre = means[0, 1:]
    covariance = (means[1:, 1:] - np.outer(centre, centre)) * _consistency_factor(
        _INLIER_QUANTILE, len(ridge)
    ) + ridge
    return centre.tolist(), _whitening(covariance).tolist()


def _covariance(vectors: np.ndarray) -> np.ndarray:
    return np.cov(vectors, rowvar=False, bias=True)


def _whitening(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _squared_distances(
    vectors: np.ndarray, centre: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.square((vectors - centre) @ _whitening(covariance).T).sum(axis=1)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
