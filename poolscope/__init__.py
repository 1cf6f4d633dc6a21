"""Liquidity-pool ingestion and fee-yield analytics on Apache Spark."""

__version__ = "0.1.0"
