"""Dashboard reports, their materialized extracts, and the pages computed from those extracts."""
