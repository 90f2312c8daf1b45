"""Structured Streaming jobs that update tables incrementally.

Each job is a class that accepts any streaming DataFrame, paired with a function that processes
the backlog in a folder of raw tables and returns the resulting table.
"""
