"""Data quality audits for errors that would otherwise propagate silently into the products."""
