"""Report functions that transform DataFrames into tables for charts and summary metrics."""
