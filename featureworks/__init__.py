"""Supervised learning on tabular and image data, with every step running on Spark."""

__version__ = "0.1.0"
