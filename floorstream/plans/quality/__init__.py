"""Data quality checks for cameras and detections."""
