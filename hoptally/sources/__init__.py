"""Data sources and sinks: input datasets, archives, topics and stored tables."""
