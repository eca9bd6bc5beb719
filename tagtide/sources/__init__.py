"""Readers and sinks: explicit schemas, crash-safe Parquet tables, topics and CSV."""
