"""Ingest landed API responses into keyed raw tables."""
