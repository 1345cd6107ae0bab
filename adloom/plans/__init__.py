"""The batch jobs, by subject.

In each package, ``jobs`` holds the entry points, which take a session and the folder of the
warehouse tables. The other modules do the work on DataFrames, and ``expected_sql`` restates the
results in DuckDB's SQL for the tests.
"""
