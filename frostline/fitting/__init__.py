"""Histogram-based tree ensemble training for large datasets: feature binning, tree growing and MLlib export."""
