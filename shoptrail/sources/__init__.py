"""Readers for input tables and for the zipped JSON-lines feeds."""
