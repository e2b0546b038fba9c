"""Whole jobs: validated load, batch load and load-then-check."""
