"""Indicators and ensemble statistics computed from the observations and the materialized data products."""
