"""Track objects across frames and cameras."""

from pyspark.sql import DataFrame, SparkSession

from floorstream.operators import floor_graphs, identity, overlap, tracks, zones
from floorstream.operators.frames import distinct_frames
from floorstream.sources.tables import read_frame_archive, read_table


def track_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pass through a camera's view, with duration, distance and speed."""
    return tracks.summarise_tracks(_track_points(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample track positions to whole seconds, regardless of frame rate or dropped frames."""
    return tracks.resample(_track_points(spark, data_dir))


def dwell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dwell time heatmap that is not biased by frame rate."""
    return tracks.dwell_heatmap(_track_points(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit to a named floor zone, such as a till or department, with its duration."""
    return zones.zone_visits(
        read_frame_archive(spark, data_dir), read_table(spark, data_dir, "floor_zones")
    )


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between a floor's grid cells, showing where traffic goes from each."""
    return tracks.cell_transitions(_track_points(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each floor's grid cells by PageRank over the cell transition graph."""
    return floor_graphs.compute_pagerank(
        tracks.count_moves(_track_points(spark, data_dir))
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short routes across a floor that are shared by multiple tracks."""
    return tracks.frequent_routes(_track_points(spark, data_dir))


def line_crossing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count footfall as tracks crossing each camera's image midline, by direction and hour."""
    return tracks.line_crossings(read_frame_archive(spark, data_dir))


def companion_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked objects that stay together, such as couples or a shopper with a cart."""
    return tracks.find_companion_tracks(_track_points(spark, data_dir))


def cross_camera_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points also reported by another camera, which a heatmap would double-count."""
    return overlap.cross_camera_matches(read_frame_archive(spark, data_dir))


def stitch_tracks_across_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch tracks of the same object across overlapping cameras so it is counted once."""
    return identity.stitch_tracks(_track_points(spark, data_dir))


def link_untracked_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an identity to detections without a tracker ID by linking them across frames."""
    frames = distinct_frames(
        read_frame_archive(spark, data_dir), "id", "world_coordinates"
    )
    return identity.chain_untracked(frames).selectExpr(
        "record_id",
        "object_index",
        "camera_id",
        "track.record_id AS chain_record_id",
        "track.object_index AS chain_object_index",
        "chain_index",
        "chain_points",
    )


def _track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_points(read_frame_archive(spark, data_dir))
