"""Spark jobs for time clock, blog and cleaning agency data.

``functions`` contains column expressions, ``operators`` DataFrame transforms, ``sources`` readers
and writers, ``plans`` the batch jobs built from them, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
