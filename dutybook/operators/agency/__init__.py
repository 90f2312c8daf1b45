"""Cleaning agency transforms: bookings, attendance and pricing for worker visits to owners' homes."""
