"""Heatmaps of the detections on each floor."""
