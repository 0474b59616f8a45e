"""Data sources and sinks: input tables, CSV directories and persisted results."""
