"""Readers and writers for Parquet tables, versioned catalogs, dump files and intermediate results."""
