"""Models trained on frame data. Each is fitted by aggregation and represented as a small table."""
