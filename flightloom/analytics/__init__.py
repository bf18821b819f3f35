"""Batch analytics over landed states: traffic, anomalies, tracks, routes and sketches."""
