"""Data sources: Parquet tables, log file streams, Kafka topics and a key-value store."""
