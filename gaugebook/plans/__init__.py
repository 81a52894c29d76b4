"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds the tables defined in ``sources.tables`` and is treated as read-only. Queries that run a job work
on copies in the scratch space. Where a result can be expressed in SQL, the sibling ``<topic>_sql`` module
defines an equivalent DuckDB query, and the tests compare the two.
"""
