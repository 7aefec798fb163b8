"""The analyses: functions from raw-table DataFrames to a result DataFrame.

Each module also holds, for most analyses, a DuckDB SQL statement over the raw tables
that states the same result independently, and a ``run_*`` function that reads the raw
tables from a root folder and returns the lazy result.
"""
