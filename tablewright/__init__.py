"""Tablewright: ingest, clean, profile and report on business data with PySpark."""

__version__ = "0.1.0"
