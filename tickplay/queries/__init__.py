"""Entry points that run each job or analysis on a directory of tables: `query(spark, data_dir)`.

Queries that write output do so in a new scratch directory and return the written data.
The `*_sql` modules define equivalent DuckDB queries, which the tests use as reference results.
"""
