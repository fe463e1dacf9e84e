"""Predefined queries over a data folder: every public function takes ``(spark, data_dir)``.

The folder holds the tables defined in ``sources.tables``. Queries write any output to a new folder
under ``spark.checkpoint.dir``; call the job in ``plans`` or ``streaming`` to set the output path
and dates. Each ``*_sql`` module provides DuckDB reference SQL for testing the matching module.
"""
