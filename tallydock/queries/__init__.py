"""Predefined jobs over a folder of bike-share tables, each a function of ``(spark, data_dir)``.

Jobs that write data use fresh scratch space and return the data read back from it. Where a job's
result can be expressed in SQL, the equivalent DuckDB query follows the function as ``<NAME>_SQL``.
"""
