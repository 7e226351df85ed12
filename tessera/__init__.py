"""Spark-native builder of monthly security panels from price and accounts tables."""

__version__ = "0.1.0"
