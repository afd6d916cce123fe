"""Predefined queries over a folder of input tables, each taking ``(spark, data_dir)``.

Queries that write output use a new run folder and return the data read back from it. Each module
has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in the tests.
"""
