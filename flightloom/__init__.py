"""Flightloom: ingestion, warehousing, quality control and analytics for aircraft states on Spark."""

__version__ = "0.1.0"
