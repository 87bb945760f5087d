"""Ready-made jobs over a folder of film tables.

Each job function takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that store tables, models or stream output write them under the session's
output folder (see :mod:`marquee.session`).  Where a job's result can be
stated in SQL, a reference query for DuckDB sits beside it as a module
constant ending in ``_SQL``; the tests compare the two.
"""
