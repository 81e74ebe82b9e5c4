"""Storage for results and intermediate tables. Writes never overwrite or delete existing files."""
