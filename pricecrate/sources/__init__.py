"""Readers and writers for input tables, stored tables, raw files and workbooks."""
