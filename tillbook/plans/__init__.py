"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

A job only passes the folder's tables to the library's DataFrame functions. Jobs that write take an
optional ``target``; without one they write to a new folder under ``spark.checkpoint.dir``.
"""
