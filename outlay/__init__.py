"""Outlay: load public expenditure reports and benchmark budget execution on Apache Spark."""

__version__ = "0.1.0"
