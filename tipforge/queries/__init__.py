"""Predefined analyses and jobs over a data directory, each a function of ``(spark, data_dir)``.

The input tables are listed in ``tipforge.sources.tables``. Queries that persist output write it to
a new workspace under ``spark.checkpoint.dir`` and return the written data.
"""
