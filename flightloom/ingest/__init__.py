"""Ingestion: convert polled snapshots to messages, and decode messages into landed flight states."""
