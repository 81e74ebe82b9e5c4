"""Classify objects from their bounding boxes using linear discriminant analysis.

Aspect ratio separates most classes, and size separates the rest given the image row, a proxy for
distance. Each class is modelled with its own mean of those three features and a covariance shared
by all classes. Training is therefore a single aggregation, and even classes with few examples are
estimated well.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    pmod,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.functions import struct_of
from floorstream.functions.geometry import box_height, box_width, is_valid_box
from floorstream.functions.text import class_label
from floorstream.operators.frames import POINT_KEY, detections, distinct_frames
from floorstream.schema import IMAGE_HEIGHT
from floorstream.storage.scratch import materialize

CLASSES_PER_BLOCK = 1_000

# Keeps the covariance invertible when a feature has zero variance.
_RIDGE_PENALTY = 1e-3


def labelled_boxes(frames: DataFrame) -> DataFrame:
    """Return the valid boxes of deduplicated frames, with their class, if any, as ``label``."""
    valid_boxes = detections(distinct_frames(frames, "bbox", "type")).filter(
        is_valid_box("bbox")
    )
    return valid_boxes.select(
        *POINT_KEY, "frame_time", "bbox", class_label("type").alias("label")
    )


def fit_classifier(boxes: DataFrame) -> DataFrame:
    """Fit the ``weights`` and ``intercept`` of each label's score on the labelled boxes.

    Only the pooled covariance is collected to the driver, regardless of the number of labels.
    """
    features = _box_features()
    covariance = array(*(covar_pop(a, b) for a in features for b in features))
    class_stats = materialize(
        boxes.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            count("*").alias("examples"),
            array(*map(avg, features)).alias("mean"),
            covariance.alias("scatter"),
        )
    )
    dim = len(features)
    example_count = col("examples")
    weighted_sums = (
        zeroifnull(F.sum(get("scatter", i) * example_count)) for i in range(dim * dim)
    )
    total, *pooled = class_stats.agg(
        greatest(F.sum(example_count), lit(1)), *weighted_sums
    ).first()
    precision = np.linalg.inv(
        np.reshape(pooled, (dim, dim)) / total + _RIDGE_PENALTY * np.eye(dim)
    )
    weights = array(*(_dot(col("mean"), row) for row in precision.tolist()))
    intercept = ln(example_count / total) - _dot(weights, col("mean")) / 2
    return class_stats.select(
        "label", weights.alias("weights"), intercept.alias("intercept")
    )


def predict_classes(boxes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to distinct rows with a valid ``bbox``; null if the model is empty.

    Each box is scored against one block of classes at a time. Most models fit in a single block.
    """

    def score_class(class_params: Column) -> Column:
        score = (
            _dot(col("features"), class_params["weights"]) + class_params["intercept"]
        )
        return struct_of(score=score, label=class_params["label"])

    num_blocks = max(math.ceil(model.count() / CLASSES_PER_BLOCK), 1)
    by_block = model.groupBy(pmod(F.hash("label"), num_blocks).alias("block"))
    class_blocks = by_block.agg(collect_list(struct(*model.columns)).alias("classes"))
    with_features = boxes.withColumn("features", array(*_box_features()))
    replicated = with_features.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    joined = join_lookup(replicated, class_blocks, ["block"], "left")
    best_class = array_max(transform("classes", score_class))
    if num_blocks == 1:
        return joined.select(
            *boxes.columns, best_class["label"].alias("predicted_type")
        )
    return joined.groupBy(*boxes.columns).agg(
        F.max(best_class)["label"].alias("predicted_type")
    )


def _box_features() -> list[Column]:
    """Return log aspect ratio, log height and image row, clipped to limit the effect of outliers."""

    def clip(value: Column, low: float, high: float) -> Column:
        return least(greatest(value, lit(low)), lit(high))

    return [
        clip(ln(box_width("bbox") / box_height("bbox")), -2, 2),
        clip(ln(box_height("bbox")), 2, 7),
        clip(col("bbox.bry") / IMAGE_HEIGHT, 0, 1),
    ]


def _dot(a: Column, b: Column | list[float]) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]
