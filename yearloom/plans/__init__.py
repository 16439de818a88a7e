"""Multi-product jobs: full builds, and refreshes after new submissions."""
