"""Named jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``raw_log.parquet``, ``offset_ledger.parquet`` and
``channels.parquet``. Jobs that write (backfills, streams, ledger saves) put
their output under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""
