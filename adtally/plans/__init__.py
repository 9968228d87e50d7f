"""Entry points that run each job against an archive of tables (see ``sources.archive``).

Each plan takes a SparkSession and the archive path and returns a DataFrame. Plans that write
data use new directories under ``spark.checkpoint.dir``; the archive is never modified.

Plans that can be expressed in SQL have a ``*_SQL`` constant with an equivalent DuckDB query
over views named after the archive's tables. The tests compare each plan with its reference query.
"""
