"""Tillhouse: a Spark pipeline that loads wide sales CSV files into a validated dimensional warehouse."""

__version__ = "0.1.0"
