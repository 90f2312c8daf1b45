"""Data sources and sinks: raw tables, delimited text, output directories and scratch storage."""
