"""DataFrame transforms.

The top-level modules work on any table. ``timeclock``, ``blog`` and ``agency`` contain the business
rules and reports of the three systems.
"""
