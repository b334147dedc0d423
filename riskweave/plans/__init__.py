"""Credit risk jobs that compose operators over the tables in one input directory.

Every job takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that also write
files accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent
DuckDB queries, which the tests use as an independent reference.
"""
