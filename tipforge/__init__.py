"""Tip prediction on Spark: trip ingestion and model training, explainability and monitoring."""

__version__ = "0.1.0"
