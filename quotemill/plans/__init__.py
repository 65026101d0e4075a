"""Batch jobs that connect operators to inputs and tables.

A job takes a session and an input directory, and returns its result. Jobs that write also take ``out_dir``,
the target warehouse, which defaults to a new directory in the shared scratch space. Each ``*_sql`` module
defines equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
