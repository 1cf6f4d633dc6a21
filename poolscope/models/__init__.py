"""Spark ML models trained on pool history."""
