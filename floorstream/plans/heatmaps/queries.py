"""Heatmap and spatial connectivity queries over the detections on each floor."""

from pyspark.sql import DataFrame, SparkSession

from floorstream.operators import cleaning, density, floor_graphs, heatmaps
from floorstream.sources.tables import read_frame_archive, read_table
from floorstream.storage.scratch import new_scratch_path, write_table


def floor_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all of each floor's stored and archived points into a heatmap of one-metre cells."""
    floors = read_table(spark, data_dir, "stored_floors")
    return heatmaps.full_heatmap(read_frame_archive(spark, data_dir), floors)


def people_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of people, separating out carts, mannequins and duplicate bounding boxes."""
    return cleaning.people_heatmap(read_frame_archive(spark, data_dir))


def heatmap_zoom_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each floor's heatmap as map ``tiles`` at six zoom levels, partitioned by level."""
    output_dir = output_dir or new_scratch_path(spark, "zoom-levels")
    tiles = heatmaps.zoom_levels(read_frame_archive(spark, data_dir))
    return write_table(tiles, f"{output_dir}/tiles", ["zoom"])


def smoothed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blur each floor's heatmap into a smooth density for display."""
    return heatmaps.blur(heatmaps.cell_counts(read_frame_archive(spark, data_dir)))


def daily_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest cells per floor and day."""
    return heatmaps.daily_top_cells(read_frame_archive(spark, data_dir))


def heatmap_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each floor's traffic distribution."""
    return heatmaps.weekly_change(read_frame_archive(spark, data_dir))


def direction_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant direction of movement in each cell of a floor."""
    return heatmaps.direction_field(read_frame_archive(spark, data_dir))


def sample_heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 500 points per floor, small enough to plot."""
    return heatmaps.sample_points(read_frame_archive(spark, data_dir))


def approx_covered_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily ``sketches`` and use them to estimate floor coverage per day and overall."""
    output_dir = output_dir or new_scratch_path(spark, "coverage")
    sketches = heatmaps.daily_coverage_sketches(read_frame_archive(spark, data_dir))
    return heatmaps.estimate_coverage(write_table(sketches, f"{output_dir}/sketches"))


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each floor's adjacent high-traffic cells into connected regions."""
    return floor_graphs.hot_regions(
        heatmaps.cell_counts(read_frame_archive(spark, data_dir))
    )


def walking_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's distance from its floor's busiest cell, via cells with detections."""
    return floor_graphs.walking_distances(
        heatmaps.cell_counts(read_frame_archive(spark, data_dir))
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-minute density-based clusters, of any shape, where objects gather or dwell."""
    return density.density_clusters(read_frame_archive(spark, data_dir))
