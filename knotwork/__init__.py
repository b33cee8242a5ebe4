"""Knotwork: triangle counting, modularity and community detection for large graphs on Spark."""

__version__ = "0.1.0"
