"""Reusable DataFrame operators for the catalog jobs."""
