"""Readers for the source catalog, the stored index and the raw service responses."""
