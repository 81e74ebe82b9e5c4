"""Trained models applied to held-out data."""
