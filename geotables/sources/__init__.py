"""Readers for text CSV, typed CSV, dated file sets and workbooks."""
