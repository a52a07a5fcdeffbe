"""Weekly baseball analytics on Spark: game messages, pitch features and run-value models."""

__version__ = "0.1.0"
