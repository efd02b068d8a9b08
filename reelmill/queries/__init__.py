"""Predefined jobs over a directory of landed tables, each called as ``job(spark, data_dir)``.

Jobs that write tables also accept a ``destination``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module expresses the results of the corresponding job module in DuckDB SQL.
"""
