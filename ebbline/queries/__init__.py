"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries expressible in plain SQL have a DuckDB reference statement named ``<QUERY>_SQL``. It is
written for clarity rather than scale, and the tests validate the Spark query against it.
"""
