"""Jobs: each reads a folder of project tables and returns one report or result.

Every job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the report.  Where SQL can state a job's result, the module holds
it beside the job as a ``*_SQL`` constant, written for DuckDB over views named
after the tables; the test suite compares the two.
"""
