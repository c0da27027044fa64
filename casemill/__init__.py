"""Governed analytics for monthly public-assistance reports, built on PySpark."""

__version__ = "0.1.0"
