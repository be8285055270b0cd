"""Column expressions for parsing cells and week labels, and for assigning seasons and chart series."""
