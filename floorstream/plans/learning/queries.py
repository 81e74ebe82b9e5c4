"""Machine learning reports built on the frame archive.

The predictive reports train on frames before ``train_until`` and return predictions for later
frames alongside the actual values, so accuracy can be evaluated directly from the result.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull

from floorstream.distributed.lookups import join_lookup
from floorstream.functions.times import timestamp_literal
from floorstream.models import (
    anomalies,
    calibration,
    forecast,
    hotspots,
    journeys,
    motion,
    object_classes,
    rhythms,
    similar_days,
)
from floorstream.operators.tracks import track_points
from floorstream.sources.tables import read_frame_archive
from floorstream.storage.scratch import materialize, new_scratch_path, write_table

TRAIN_UNTIL = datetime(2024, 3, 14, tzinfo=UTC)
MIN_TRAINING_LOADS = 3


def learn_camera_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit each camera's mapping from boxes to floor positions and save it as ``calibrations``."""
    output_dir = output_dir or new_scratch_path(spark, "calibration")
    examples = calibration.calibration_examples(read_frame_archive(spark, data_dir))
    is_training = col("frame_time") < timestamp_literal(train_until)
    fitted = calibration.fit_calibrations(examples.filter(is_training))
    model = write_table(fitted, f"{output_dir}/calibrations")
    return calibration.predict_positions(
        examples.filter(~is_training), model
    ).selectExpr(
        "record_id",
        "object_index",
        "floor_id",
        "camera_id",
        "x AS actual_x",
        "y AS actual_y",
        "predicted_x",
        "predicted_y",
    )


def classify_object_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a bounding box ``classifier``, then score held-out and unlabelled boxes."""
    output_dir = output_dir or new_scratch_path(spark, "object-classes")
    boxes = materialize(
        object_classes.labelled_boxes(read_frame_archive(spark, data_dir))
    )
    is_training = isnotnull("label") & (
        col("frame_time") < timestamp_literal(train_until)
    )
    fitted = object_classes.fit_classifier(boxes.filter(is_training))
    model = write_table(fitted, f"{output_dir}/classifier")
    return object_classes.predict_classes(boxes.filter(~is_training), model).selectExpr(
        "record_id", "object_index", "label AS actual_type", "predicted_type"
    )


def forecast_floor_occupancy(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each floor's hourly occupancy, with its historical mean as the ``baseline``."""
    loads = materialize(forecast.hourly_loads(read_frame_archive(spark, data_dir)))
    is_training = col("hour_start") < timestamp_literal(train_until)
    train_df = loads.filter(is_training)
    baselines = (
        train_df.groupBy("floor_id")
        .agg(avg("load").alias("baseline"), count("*").alias("hours"))
        .filter(col("hours") >= MIN_TRAINING_LOADS)
    )
    test_df = join_lookup(
        loads.filter(~is_training), baselines, ["floor_id"]
    ).selectExpr("floor_id", "hour_start", "load AS actual", "baseline")
    return forecast.forecast_loads(train_df, test_df)


def predict_track_position(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict a tracked object's position one second ahead, to fill in for dropped frames."""
    samples = materialize(
        motion.motion_samples(track_points(read_frame_archive(spark, data_dir)))
    )
    model = motion.fit_motion(
        samples.filter(col("target_time") < timestamp_literal(train_until))
    )
    test_df = samples.filter(col("track.started_at") >= timestamp_literal(train_until))
    return motion.predict_moves(test_df, model).selectExpr(
        "record_id",
        "object_index",
        "target_time",
        "actual_dx",
        "actual_dy",
        "predicted_dx",
        "predicted_dy",
    )


def cluster_floor_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each floor's activity into four hotspots, for placing staff or displays."""
    return hotspots.floor_hotspots(read_frame_archive(spark, data_dir))


def cluster_floor_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster floors into three groups by their hourly traffic profile."""
    return rhythms.cluster_hourly_profiles(read_frame_archive(spark, data_dir))


def similar_floor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each floor and day, find the five days on other floors with the most similar traffic."""
    return similar_days.similar_floor_days(read_frame_archive(spark, data_dir))


def score_camera_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-camera baselines, save them as ``normals`` and flag anomalous hours."""
    output_dir = output_dir or new_scratch_path(spark, "anomalies")
    features = anomalies.hourly_features(read_frame_archive(spark, data_dir))
    baselines = write_table(anomalies.fit_baselines(features), f"{output_dir}/normals")
    return anomalies.score_hours(features, baselines)


def reconstruct_visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct site visits and durations across coverage gaps, untracked cameras and floors."""
    return journeys.visitor_journeys(read_frame_archive(spark, data_dir))
