"""Built-in queries that take (spark, data_dir) and run on a directory of log tables with the standard settings.

Each query passes tables to the library's operators, reports and jobs, and writes to a new directory under
`spark.checkpoint.dir`. Streaming queries stop after their first micro-batch and restart from the checkpoint, so
every run also exercises checkpoint recovery.

Queries that can be expressed in SQL have a DuckDB reference query defined as a constant alongside them. The tests
compare the two results.
"""
