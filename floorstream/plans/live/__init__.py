"""Streaming jobs run against recorded data."""
