"""Spark pipelines that transform raw playlist exports into silver and gold tables and reports."""

__version__ = "0.1.0"
