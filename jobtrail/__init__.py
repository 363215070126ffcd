"""Spark analytics for batch job records: commands, status polls and log pages."""

__version__ = "0.1.0"
