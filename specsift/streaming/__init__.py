"""Structured Streaming jobs.

Each provides a ``start_`` function that takes any stream of messages and returns the running query,
and a job that replays the tables of a data folder through it and returns the final result.
"""
