"""Built-in queries. Each takes a Spark session and the folder containing a fleet's tables.

Queries that write or stream use a new folder under ``spark.checkpoint.dir`` and return the output read
back from it. Most queries have an equivalent DuckDB SQL statement, written for clarity rather than
scale, which the tests use as a reference implementation.
"""
