"""Audits of the model dependency graph of SQL packages."""
