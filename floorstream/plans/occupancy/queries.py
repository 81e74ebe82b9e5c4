"""Floor occupancy reports, at granularities from seconds to weeks."""

from pyspark.sql import DataFrame, SparkSession

from floorstream.operators import detection_checks, occupancy
from floorstream.sources.tables import read_frame_archive


def floor_occupancy_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects in view per floor and minute, with a trailing average."""
    return occupancy.occupancy_by_minute(read_frame_archive(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily frame and detection counts by camera, floor and location, and overall."""
    return occupancy.traffic_rollup(read_frame_archive(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each floor's typical and high occupancy by hour of the week, for staffing."""
    return occupancy.weekly_profile(read_frame_archive(spark, data_dir))


def floor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each floor on a shared time grid, using each camera's latest frame at each tick."""
    return occupancy.snapshots(read_frame_archive(spark, data_dir))


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained crowding, such as queues, for each camera."""
    return occupancy.crowding_episodes(read_frame_archive(spark, data_dir))


def object_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of object and event types per floor and day."""
    return occupancy.class_mix(read_frame_archive(spark, data_dir))


def close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often objects in the same frame are within 1.5 metres of each other."""
    return detection_checks.close_pairs(read_frame_archive(spark, data_dir))
