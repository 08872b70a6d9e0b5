"""Spark SQL interface that exposes tables, report views and routines by name."""
