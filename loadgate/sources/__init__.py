"""Readers: landed files as numbered lines, delimited feeds, workbooks,
JSON records and files chosen by extension."""
