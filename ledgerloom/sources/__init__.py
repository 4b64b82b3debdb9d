"""Readers: Parquet/catalog tables, delimited line files and JDBC sources."""
