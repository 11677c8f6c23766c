"""Readers of the input tables, vendor payload parsing and layer storage."""
