"""Analytical reports on the star schema.

Every report pre-aggregates the visits, so joins, windows and rankings process one row per state and
month, or per state and day, regardless of data volume or skew.
"""
