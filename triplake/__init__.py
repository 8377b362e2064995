"""Load, clean, serve and analyse taxi trip records on Spark."""

__version__ = "0.1.0"
