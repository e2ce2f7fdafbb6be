"""Event-time streaming jobs and reports on PySpark."""

__version__ = "0.2.0"
