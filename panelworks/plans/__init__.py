"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass a previous output directory to continue from its existing tables.

Each ``*_sql`` module defines the expected results of the corresponding job module in DuckDB SQL.
"""
