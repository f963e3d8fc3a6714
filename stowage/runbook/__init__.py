"""Ready-to-run jobs: each is a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named after the source and
archive tables (``workflow``, ``task_result``, ``workflow_changes``,
``workflow_archive``, ``result_archive``, ``copy_ledger``). Parameters are
keyword arguments whose defaults are the values an operator would use on
the December 2023 data. Jobs that write put their output in a fresh folder
under ``spark.checkpoint.dir`` and return what they read back.

Where the result of a job can be stated in SQL, the module also holds that
statement (``*_SQL``) over views named like the tables; the test suite runs
it on DuckDB and compares.
"""
