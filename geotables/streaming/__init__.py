"""Incremental jobs over daily files and relation rows that arrive over time."""
