"""Contracts, validation, file reports, rules, metrics, sinks and tables."""
