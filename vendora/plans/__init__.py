"""Business jobs over the raw shop tables.

Each plan module has DataFrame-to-DataFrame functions (the composable API)
and ``*_job(spark, data_dir)`` entry points that read the raw tables from a
folder and return the result. Where a job's answer can be stated in plain
SQL, the module also holds that SQL (a ``*_SQL`` constant, DuckDB dialect
over the raw tables registered under their names); the tests compare the
Spark job with it.
"""
