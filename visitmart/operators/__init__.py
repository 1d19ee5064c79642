"""Reusable DataFrame transformations for visits, dimensions, joins and daily time series."""
