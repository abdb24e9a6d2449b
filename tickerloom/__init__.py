"""Market data loading, reconciliation and return analytics on Apache Spark."""

__version__ = "0.1.0"
