"""Concilio: Spark jobs that reconcile names, IDs and reports for a media and marketing team."""

__version__ = "0.1.0"
