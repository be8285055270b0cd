"""DataFrame transformations used in the analysis."""
