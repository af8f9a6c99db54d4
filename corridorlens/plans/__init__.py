"""Whole jobs and named queries, each reading a folder of tables (one ``<name>.parquet`` per table)."""
