"""Operators for blog data: readers and their addresses, authors and their posts, and logins."""
