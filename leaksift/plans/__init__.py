"""Predefined jobs over a directory of company tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write results use the path in their ``output`` argument, defaulting to a new directory under
``spark.checkpoint.dir``.
"""
