"""Spark jobs that load, validate, interpolate and analyse energy and emission scenarios."""

__version__ = "0.1.0"
