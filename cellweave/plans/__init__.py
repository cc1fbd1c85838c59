"""Predefined queries and jobs. Each takes a SparkSession and the input data directory."""
