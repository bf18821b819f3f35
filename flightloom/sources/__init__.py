"""Data sources and sinks: input tables, Parquet files, topics and the file system."""
