"""Table-level jobs: each takes a session and the folder holding the tables.

A job reads the Parquet tables it needs from ``tables_dir``, runs the
operators, writes what it is meant to keep (tables, reports, models) under
the session's shared work folder, and returns its result as a DataFrame.
"""
