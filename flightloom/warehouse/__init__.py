"""Storage layer: date-partitioned datasets, catalog tables, loads, merges, exports and table maintenance."""
