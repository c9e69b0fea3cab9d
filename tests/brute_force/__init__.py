"""Brute-force reference implementations of the jobs, in plain Python that shares no code with the library.

Each function named after a job takes the input tables, as lists of dicts keyed by table name, and returns the
expected rows.
"""
