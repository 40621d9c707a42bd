"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that write data also take an ``output`` path, which defaults to a new subfolder of the
shared scratch folder.
"""
