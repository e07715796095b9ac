"""Analytical reports on a stored warehouse, supplementing its two data marts."""
