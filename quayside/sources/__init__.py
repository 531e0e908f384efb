"""Data sources and sinks: feed files, record tables, the store and databases."""
