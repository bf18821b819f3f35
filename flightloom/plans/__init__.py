"""Multi-step jobs: the daily refresh, backfills, and the end-to-end pipeline from snapshots to the summary."""
