"""Errors that abort a job before it publishes any output."""


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unsupported type or invalid header."""


class DataError(ValueError):
    """Raised when rows violate a constraint that the job depends on, such as key uniqueness."""
