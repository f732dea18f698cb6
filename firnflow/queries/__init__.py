"""Query functions that run each analysis with the default settings, given a Spark session and an input folder.

The folder contains ``fixes.parquet`` and the other tables in ``schemas.TABLE_SCHEMAS``. Queries that persist data
write it to a new folder under ``spark.checkpoint.dir``. To customize settings or output folders, call the
underlying operators, plans and streams directly.

Companion ``_sql`` modules provide equivalent DuckDB SQL as an independent reference implementation.
"""
