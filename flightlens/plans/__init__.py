"""Execution plan helpers for joins, parallelism and materialization. They never change a job's results."""
