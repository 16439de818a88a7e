"""Readers and writers for input tables, CSV files, the external demand table and published datasets."""
