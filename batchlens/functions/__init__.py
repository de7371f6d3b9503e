"""Column expressions for time arithmetic, cell parsing and the plant's naming conventions."""
