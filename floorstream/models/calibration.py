"""Calibrate each camera's mapping from bounding boxes to floor positions.

An object touches the floor at the bottom centre of its bounding box, and a camera maps the floor to
its image by a homography. With that foot point as ``(u, v)``::

    x = (h0 + h1 u + h2 v) / w,   y = (h3 + h4 u + h5 v) / w,   w = 1 + h6 u + h7 v

Multiplying by ``w`` makes this linear in ``h``, so least squares needs only sums of products, which
Spark aggregates before the shuffle. That leaves one 8 by 8 linear system per camera.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    lit,
    pandas_udf,
    percentile_approx,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.functions import struct_of
from floorstream.functions.geometry import box_centre_x, distance, here, is_valid_box
from floorstream.operators.frames import POINT_KEY, VIEW_KEY, distinct_frames, points
from floorstream.schema import IMAGE_HEIGHT, IMAGE_WIDTH
from floorstream.storage.scratch import materialize

MIN_EXAMPLES = 30
# Positions more than this many metres from a camera's median position are treated as invalid.
MAX_VIEW_RADIUS = 500
# Normalized image coordinates span -1 to 1. Foot points beyond this limit are also invalid.
MAX_FOOT_OFFSET = 2
# Keeps the system nonsingular when a camera has observed only one position.
_RIDGE_PENALTY = 1e-4
# Shrinks cameras with little data towards the median perspective of all cameras.
_PERSPECTIVE_PRIOR_WEIGHT = 0.1
# Lower bound on ``w`` for positions near or above the horizon, where it reaches 0.
_MIN_DEPTH_FACTOR = 0.02
_TERM_COUNT = 9


def calibration_examples(frames: DataFrame) -> DataFrame:
    """Return detections with a valid ``bbox`` and local ``x`` and ``y`` from distinct frames."""
    detections = points(
        distinct_frames(frames, "bbox", "local_coordinates"), "local_coordinates"
    )
    valid_detections = detections.where(is_valid_box("bbox"))
    return materialize(
        valid_detections.select(*POINT_KEY, *VIEW_KEY, "frame_time", "bbox", "x", "y")
    )


def fit_calibrations(examples: DataFrame) -> DataFrame:
    """Fit a ``centre`` and a homography ``h`` relative to it for each view with enough examples."""
    moments = materialize(_compute_moments(examples))
    initial_fit = _solve_normal_equations(
        moments, perspective=(0.0, 0.0), pull=_RIDGE_PENALTY
    )
    medians = (zeroifnull(_approx_median(get("h", i), decimals=2)) for i in (6, 7))
    return _solve_normal_equations(
        moments, tuple(initial_fit.agg(*medians).first()), _PERSPECTIVE_PRIOR_WEIGHT
    )


def predict_positions(boxes: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add ``predicted_x`` and ``predicted_y`` to the rows whose view is calibrated."""
    u, v = _foot_point()
    h = [get("h", i) for i in range(8)]
    w = greatest(1 + h[6] * u + h[7] * v, lit(_MIN_DEPTH_FACTOR))
    predictions = {
        "predicted_x": col("centre.x") + (h[0] + h[1] * u + h[2] * v) / w,
        "predicted_y": col("centre.y") + (h[3] + h[4] * u + h[5] * v) / w,
    }
    return (
        join_lookup(boxes, calibrations, VIEW_KEY)
        .withColumns(predictions)
        .drop("centre", "h")
    )


def _foot_point() -> tuple[Column, Column]:
    return (
        box_centre_x("bbox") / (IMAGE_WIDTH / 2) - 1,
        col("bbox.bry") / (IMAGE_HEIGHT / 2) - 1,
    )


def _approx_median(value: Column, decimals: int = 0) -> Column:
    """Return the approximate median, rounded to mask partition-dependent estimation error."""
    return F.round(percentile_approx(value, 0.5), decimals)


def _compute_moments(examples: DataFrame) -> DataFrame:
    """Compute per-view ``moments`` of nine terms: 1, u and v, each multiplied by 1, x and y."""
    centre = struct_of(x=_approx_median(col("x")), y=_approx_median(col("y")))
    centres = (
        examples.groupBy(*VIEW_KEY)
        .agg(centre.alias("centre"), count("*").alias("examples"))
        .where(col("examples") >= MIN_EXAMPLES)
    )
    u, v = _foot_point()
    is_in_view = distance(here(), "centre") <= MAX_VIEW_RADIUS
    is_in_image = greatest(F.abs(u), F.abs(v)) <= MAX_FOOT_OFFSET
    weight = col("weight")
    scales = (
        weight,
        weight * (col("x") - col("centre.x")),
        weight * (col("y") - col("centre.y")),
    )
    values = (scale * factor for scale in scales for factor in (1, u, v))
    terms = {f"term_{i}": value for i, value in enumerate(values)}
    term_pairs = combinations_with_replacement(map(col, terms), 2)
    return (
        join_lookup(examples, centres, VIEW_KEY)
        .withColumn("weight", (is_in_view & is_in_image).cast("double"))
        .withColumns(terms)
        .groupBy(*VIEW_KEY, "centre")
        .agg(array(*(F.sum(a * b) for a, b in term_pairs)).alias("moments"))
    )


def _solve_normal_equations(
    moments: DataFrame, perspective: tuple[float, float], pull: float
) -> DataFrame:
    """Solve each view's normal equations, regularizing ``h6`` and ``h7`` towards a prior."""
    basis = np.eye(_TERM_COUNT)
    # Per axis, the coefficients of h and the target, as linear combinations of the terms.
    equations = (
        (np.r_[basis[0:3], 0 * basis[0:3], -basis[4:6]], basis[3]),
        (np.r_[0 * basis[0:3], basis[0:3], -basis[7:9]], basis[6]),
    )
    penalty = np.r_[[_RIDGE_PENALTY] * 6, pull, pull]
    prior = np.r_[[0] * 6, perspective]

    @pandas_udf("array<double>")
    def solve_homographies(sums: pd.Series) -> pd.Series:
        gram = np.empty((len(sums), len(basis), len(basis)))
        rows, columns = np.triu_indices(len(basis))
        gram[:, rows, columns] = gram[:, columns, rows] = np.stack(sums)
        lhs = np.diag(penalty) + sum(
            coeffs @ gram @ coeffs.T for coeffs, _ in equations
        )
        rhs = penalty * prior + sum(
            coeffs @ gram @ target for coeffs, target in equations
        )
        return pd.Series(list(np.linalg.solve(lhs, rhs[..., None])[..., 0]))

    return moments.select(*VIEW_KEY, "centre", solve_homographies("moments").alias("h"))
