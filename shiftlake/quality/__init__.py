"""Data quality: generic checks, warehouse rules, a severity-graded suite and column profiling."""
