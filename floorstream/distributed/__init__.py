"""Generic operations that stay parallel when data is skewed to one floor, camera or timestamp."""
