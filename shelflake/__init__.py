"""Retail sales analytics on Spark: from retailers' raw exports to marts, audits and models."""

__version__ = "0.1.0"
