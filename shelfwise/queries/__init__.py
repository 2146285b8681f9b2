"""Predefined queries over a directory of shop tables, using default settings.

Every query takes ``(spark, data_dir)`` and publishes any output to a new location under
``spark.checkpoint.dir``. To choose the location, call the job in ``plans`` or ``streaming``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is a simple DuckDB
reference implementation, and the tests compare the two results.
"""
