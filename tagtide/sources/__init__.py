"""Data sources and sinks: message channels, Parquet directories and keyed tables."""
