"""Standard reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Reports run the library's operators and jobs on the input tables in ``data_dir``, using the settings
in ``defaults``. Jobs write their tables to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant. This is a DuckDB reference
implementation, written for clarity rather than speed, that the tests compare the query against.
"""
