"""Minimum covariance determinant (MCD) estimation for many groups of any size.

A group's estimate is the mean and covariance of the half of its points whose covariance has the
smallest determinant. It is found with concentration steps (Rousseeuw and Van Driessen, 1999):
select the half nearest to the current estimate, then refit. Each step pre-aggregates the points'
moments into narrow distance buckets (shells), so a group of any size is reduced to a few hundred
rows before the shuffle, and the nearest half is a contiguous range of shells.

Points must be scaled so that 1 is the smallest meaningful spread on each axis. Every covariance is
regularized by adding the identity, which keeps it invertible when most points are identical.
"""

import math
from functools import partial, reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import Columns, map_slices
from dutybook.operators.skew import join_skewed
from dutybook.sources.scratch import Scratch, stage

SUPPORT_FRACTION = 0.5
# The reweighted estimate uses all points within this distance quantile of the raw MCD estimate.
REWEIGHTING_LEVEL = 0.975
# A search has converged once a step reduces the log determinant by less than this.
TOLERANCE = 0.02
MAX_STEPS = 30

_SHELLS_PER_DOUBLING = 16
_NEAREST_SHELL = 1 / 64
_ESTIMATE_SCHEMA = (
    "group string, start int, center array<double>, precision array<double>, "
    "log_det double, settled boolean"
)


def chi2_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at ``value`` using a series expansion."""
    half_value, shape = value / 2, dof / 2
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(400)
    )
    return sum(map(math.exp, log_terms))


def chi2_quantile(level: float, dof: int) -> float:
    """Return the squared distance that covers a fraction ``level`` of a normal distribution."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, dof) < level else (low, mid)
    return high


def squared_distance(axes: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    deltas = [F.col("point")[axis] - F.col("center")[axis] for axis in range(axes)]
    terms = (
        deltas[i] * deltas[j] * F.col("precision")[i * axes + j] * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(axes), 2)
    )
    return reduce(add, terms)


def fit_groups(points: DataFrame, axes: int) -> DataFrame:
    """Estimate the ``center`` and row-major ``precision`` of ``point`` for each ``group``.

    No sampling is used, and ``points`` is scanned once per step. Two searches run together,
    initialized from the median and from the empirical covariance; the lower determinant is chosen.
    """
    with Scratch(points.sparkSession) as scratch:
        estimates = scratch.stage(_initial_estimates(points, axes))
        for _ in range(MAX_STEPS):
            unconverged = estimates.filter("NOT settled")
            if unconverged.isEmpty():
                break
            updated = _update_estimates(
                _with_distances(points, unconverged, axes),
                axes,
                SUPPORT_FRACTION,
                SUPPORT_FRACTION,
            )
            estimates = scratch.stage(estimates.filter("settled").unionByName(updated))

        min_det_estimate = F.min_by(F.struct("*"), F.struct("log_det", "start")).alias(
            "best"
        )
        best_estimates = scratch.stage(
            estimates.groupBy("group").agg(min_det_estimate).select("best.*")
        )
        is_inlier = F.col("distance") <= chi2_quantile(REWEIGHTING_LEVEL, axes)
        reweighted = _update_estimates(
            _with_distances(points, best_estimates, axes).filter(is_inlier),
            axes,
            1,
            REWEIGHTING_LEVEL,
        )
        return stage(
            reweighted.select("group", "center", "precision").hint("rebalance")
        )


def _initial_estimates(points: DataFrame, axes: int) -> DataFrame:
    initial_cols = {"start": F.lit(0), "log_det": F.lit(math.inf)}
    empirical = _update_estimates(
        points.withColumns(initial_cols | {"distance": F.lit(0.0)}), axes, 1, 1
    )
    medians = [
        F.percentile_approx(F.col("point")[axis], 0.5, 1000) for axis in range(axes)
    ]
    identity = F.lit(np.eye(axes).ravel().tolist())
    median_start_cols = initial_cols | {
        "start": F.lit(1),
        "precision": identity,
        "settled": F.lit(False),
    }
    centers = points.groupBy("group").agg(F.array(*medians).alias("center"))
    return empirical.unionByName(centers.withColumns(median_start_cols))


def _with_distances(points: DataFrame, estimates: DataFrame, axes: int) -> DataFrame:
    return join_skewed(points, estimates, "group").withColumn(
        "distance", squared_distance(axes)
    )


def _update_estimates(
    distances: DataFrame, axes: int, share: float, coverage: float
) -> DataFrame:
    """Refit on the nearest ``share`` of points, treated as a normal truncated to ``coverage``."""
    log_distance = F.log2(F.col("distance") + _NEAREST_SHELL)
    shell = F.floor(log_distance * _SHELLS_PER_DOUBLING).cast("double").alias("shell")
    factors = [F.lit(1.0), *(F.col("point")[axis] for axis in range(axes))]
    moment_sums = [F.sum(a * b) for a, b in combinations_with_replacement(factors, 2)]
    search_keys = ["group", "start", "log_det"]
    shells = distances.groupBy(*search_keys, shell).agg(
        F.array(*moment_sums).alias("sums")
    )
    flattened_shells = F.flatten(
        F.sort_array(F.collect_list(F.concat(F.array("shell"), "sums")))
    )
    searches = shells.groupBy(*search_keys).agg(flattened_shells.alias("shells"))
    consistency_factor = (
        coverage / chi2_cdf(chi2_quantile(coverage, axes), axes + 2)
        if coverage < 1
        else 1
    )
    return map_slices(
        searches,
        partial(_estimate_from_shells, axes, share, consistency_factor),
        _ESTIMATE_SCHEMA,
        "shells",
    )


def _estimate_from_shells(
    axes: int, share: float, widening: float, searches: pa.RecordBatch
) -> Columns:
    """Compute each search's next estimate from its shells, sorted by ascending distance."""
    upper_indices = np.triu_indices(axes + 1)
    moments = np.zeros((len(searches), axes + 1, axes + 1))
    for moment_matrix, shells in zip(moments, searches["shells"]):
        moment_sums = shells.values.to_numpy().reshape(-1, len(upper_indices[0]) + 1)[
            :, 1:
        ]
        counts = moment_sums[:, 0]
        support_size = share * counts.sum() + (1 - share) * (axes + 1)
        weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
        moment_matrix[upper_indices] = moment_matrix.T[upper_indices] = (
            weights @ moment_sums / (weights @ counts)
        )
    centers = moments[:, 0, 1:]
    scatter = moments[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
    covariances = widening * scatter + np.eye(axes)
    log_dets = np.linalg.slogdet(covariances).logabsdet
    return {
        "group": searches["group"],
        "start": searches["start"],
        "center": centers.tolist(),
        "precision": np.linalg.inv(covariances).reshape(len(searches), -1).tolist(),
        "log_det": log_dets,
        "settled": log_dets > searches["log_det"].to_numpy() - TOLERANCE,
    }
