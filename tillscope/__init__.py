"""Analytics for an online shop's event log, built on Spark DataFrames."""

__version__ = "0.1.0"
