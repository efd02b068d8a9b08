"""Clean, reconcile, profile and load film data with Spark."""

__version__ = "0.1.0"
