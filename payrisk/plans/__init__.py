"""Composed jobs. Each job function takes a SparkSession and the folder holding the
input tables and returns its result as a DataFrame."""
