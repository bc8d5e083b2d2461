"""Data sources and sinks: input tables, topics, captures and stored tables."""
