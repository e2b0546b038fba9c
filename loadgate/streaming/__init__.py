"""Continuous loading of files as they land."""
