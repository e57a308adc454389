"""Readers for delivered tables (Parquet, CSV, JDBC) and file sinks."""
