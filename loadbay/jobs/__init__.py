"""Built-in jobs over a folder of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

A job creates its own targets through `loadbay.jobs.workspace`, processes data with the library,
and reads back the result. Some jobs simulate failures: they abort midway or attempt a write that must
be rejected, and fail unless the target handles it correctly. Where the result can be expressed in SQL,
a constant after the job holds a DuckDB reference query, and the tests compare the two.
"""
