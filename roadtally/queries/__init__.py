"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the standard tables as ``<name>.parquet``. Queries that write tables use
a new folder under ``spark.checkpoint.dir``; call the job in ``roadtally.plans`` or
``roadtally.streaming`` to choose the folder. The ``*_sql`` modules contain the equivalent DuckDB SQL.
"""
