"""Predefined jobs that run on a directory of tables.

Each job is a function of `(spark, data_dir)` that returns a DataFrame. Streaming jobs replay the
stored table through the live pipeline and return its output.

Jobs that persist data also accept a `workspace`, a dedicated directory for their output. Later
runs resume from it and process only new input. Without a workspace, a job starts from the
beginning in a scratch directory.

The `sql` directory contains plain SQL reference implementations of the exact (non-approximate)
jobs, which the tests compare results against.
"""
