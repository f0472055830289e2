"""Named queries over a folder of tables, and whole batch jobs.

A *table folder* holds ``crop_reports.parquet``, ``crop_requests.parquet`` and
``season_months.parquet``.  Every query function takes ``(spark, folder)`` and
returns a lazy DataFrame built from the operators.  Where SQL can state a
query's result exactly, a DuckDB SQL constant named ``<QUERY>_SQL`` sits
beside the function; it reads the same tables as views named after them and
serves as an independent check in the tests.
"""
