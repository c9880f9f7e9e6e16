"""Published queries: each is ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one parquet dataset per table
(``weather_daily.parquet``, ``history_docs.parquet``, ...).  Queries that
write (loads, sinks, streams) put their tables and checkpoints under the
session's ``spark.checkpoint.dir``.
"""
