"""Reporting jobs. Each takes a SparkSession and the directory of an export or a stored database."""
