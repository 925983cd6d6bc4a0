"""Output sinks: transactional Parquet tables, a key-value store and a SQL database."""
