"""stowage: archive, mirror, reconcile and purge operational tables with Spark.

The library moves a parent table and its child table from an operational
store into a partitioned lake archive and keeps both sides honest:

* ``plans``      end-to-end jobs (backfill, snapshot, aged archive, purge, ledger)
* ``operators``  DataFrame -> DataFrame building blocks (selection, buckets,
                 counting, conforming, reconciliation, change-log semantics)
* ``functions``  column expressions (time zones, rounding, text rendering)
* ``sources``    readers and writers (Parquet tables, JDBC, archive sinks)
* ``streaming``  the change-log mirror on Structured Streaming
* ``runbook``    ready-to-run jobs with the parameters an operator uses,
                 each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
