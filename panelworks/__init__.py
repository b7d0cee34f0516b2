"""Audited panel imports, a run ledger and run gates on Apache Spark."""

__version__ = "0.1.0"
