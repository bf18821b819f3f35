"""Data-quality checks, the quality gate that runs them in sequence, and feed profiling."""
