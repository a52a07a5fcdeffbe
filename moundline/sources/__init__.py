"""Data sources and sinks: Parquet, CSV, the message log and databases."""
