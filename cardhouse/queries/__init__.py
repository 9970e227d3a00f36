"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The input directory is never modified. Jobs that write apply their warehouse changes in scratch
space and return the written data. Each module has a ``<module>_sql`` counterpart with a simple,
unoptimized reference implementation in DuckDB SQL; the tests compare the two.
"""
