"""Wakeline: aircraft position reports on Spark, from raw snapshots to live views and analytics."""

__version__ = "0.1.0"
