"""Warehouse models, defined over raw tables or other models, and the build that materializes them."""
