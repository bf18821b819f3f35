"""Structured Streaming jobs. Each takes a stream, its output locations and a `StreamRun`."""
