"""A payments data lake with fraud scoring, built on Spark batch and streaming jobs."""

__version__ = "0.1.0"
