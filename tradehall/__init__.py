"""Marketplace data jobs on Spark: catalog, accounts, purchases, and the reports built on them."""

__version__ = "0.1.0"
