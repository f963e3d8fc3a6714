"""Readers and writers: Parquet tables, JDBC sources and archive sinks."""
