"""Models trained on landed states: faults, outliers, flight regimes, altitudes, traffic and corridors."""
