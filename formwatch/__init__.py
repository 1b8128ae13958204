"""formwatch: insider-transaction and institutional-holding analytics on Apache Spark."""

__version__ = "0.1.0"
