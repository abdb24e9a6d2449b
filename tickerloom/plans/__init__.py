"""Batch jobs. Each job is a function that takes a Spark session and a `source` directory and returns its result.

Jobs that write tables take a `target` directory, which defaults to a new one under
`spark.checkpoint.dir`. Reports take a `database` directory: they read the company list, quote tables
and return panel from it if present, and otherwise derive them from `source`. Jobs with a `target`
look for these tables in the target.

The `*_sql` modules contain equivalent DuckDB SQL, used as the reference implementation in tests.
"""
