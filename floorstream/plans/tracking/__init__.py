"""Object tracking across frames and cameras."""
