"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# These settings don't affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running jobs from filling the shared directory with intermediate checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "floorstream") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
