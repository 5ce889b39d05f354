"""Data quality rules, the queries that implement them, and a runner for check suites."""
