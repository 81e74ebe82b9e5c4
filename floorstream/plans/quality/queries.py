"""Data quality reports on camera faults, camera behaviour and spurious detections."""

from pyspark.sql import DataFrame, SparkSession

from floorstream.operators import (
    alignment,
    camera_health,
    cleaning,
    detection_checks,
    overlap,
)
from floorstream.sources.tables import read_frame_archive, read_table


def camera_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each camera's floor, label, position and detector version."""
    return camera_health.attribute_versions(read_frame_archive(spark, data_dir))


def floor_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras whose reported site, level or origin conflicts with their floor's document."""
    return camera_health.attribute_conflicts(read_frame_archive(spark, data_dir))


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving frames that would overwrite newer data in a last-write-wins store."""
    return camera_health.stale_overwrites(read_frame_archive(spark, data_dir))


def frame_loss_and_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropped frames, reboots and resends from each camera's frame counter."""
    return camera_health.frame_losses(read_frame_archive(spark, data_dir))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a camera repeatedly sends identical frame content."""
    return camera_health.frozen_feeds(read_frame_archive(spark, data_dir))


def camera_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's clock offset relative to the other cameras on its server."""
    return camera_health.clock_offsets(read_frame_archive(spark, data_dir))


def repair_frame_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible frame timestamps."""
    return cleaning.impute_frame_times(read_frame_archive(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per server, to tune allowed lateness in streaming jobs."""
    return camera_health.delay_quantiles(read_table(spark, data_dir, "camera_frames"))


def detector_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each camera's detections per frame between consecutive detector versions."""
    return camera_health.detector_versions(read_frame_archive(spark, data_dir))


def geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid bounding boxes and inconsistent positions per camera and day."""
    return detection_checks.geometry_audit(read_frame_archive(spark, data_dir))


def suppress_duplicate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate detections of an object within a frame, to be removed before counting."""
    return detection_checks.duplicate_boxes(read_frame_archive(spark, data_dir))


def static_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find static objects that a camera repeatedly detects, such as mannequins and posters."""
    return detection_checks.static_boxes(read_frame_archive(spark, data_dir))


def camera_coverage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's observed floor coverage area."""
    return overlap.coverage_areas(read_frame_archive(spark, data_dir))


def camera_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras on the same floor with overlapping coverage and measure their redundancy."""
    return overlap.footprint_overlap(read_frame_archive(spark, data_dir))


def camera_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the offset between positions that overlapping cameras report for the same object."""
    return alignment.camera_shifts(read_frame_archive(spark, data_dir))


def camera_sole_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each camera's exclusive floor coverage, to prioritise repairs."""
    return overlap.exclusive_coverage(read_frame_archive(spark, data_dir))
