"""The six data products that downstream teams use in their studies."""
