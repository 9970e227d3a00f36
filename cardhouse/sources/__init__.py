"""Readers for the file drop, the source database and directories of Parquet tables."""
