"""Data ingestion and export: wide CSV files, unvalidated uploads, submissions, rating updates and extracts."""
