"""Predefined Spark jobs that run on a directory of Parquet tables.

A plan takes `(spark, data_dir)` and returns a DataFrame. Any other parameters are optional keyword arguments.
Plans that persist tables write them to `output`, which defaults to a new scratch directory.

For plans with an exact result, `sql/<plan>.sql` provides a reference implementation in plain DuckDB SQL that
is not designed to scale. The tests compare each plan's output with its reference query.
"""
