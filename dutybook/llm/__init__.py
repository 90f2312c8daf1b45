"""Operators that convert a document corpus into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore any
columns they don't reference. Each row is one document. Null text is treated as empty, texts are
never truncated, and empty input produces empty output. ``queries`` applies each operator to a
directory of tables. Nothing else in the library depends on this package.
"""
