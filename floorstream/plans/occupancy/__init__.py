"""Floor occupancy over time."""
