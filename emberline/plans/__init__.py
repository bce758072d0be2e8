"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query only selects its input tables and composes operators or jobs. Queries that persist tables or models
write to a new directory under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
