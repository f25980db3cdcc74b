"""Freight load pricing on Spark: cleaning, features, splits, models, scoring and checks."""

__version__ = "0.1.0"
