"""Specification-driven ETL and ride-hailing analytics on PySpark."""

__version__ = "0.1.0"
