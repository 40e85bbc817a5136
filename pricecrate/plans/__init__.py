"""Lazy transformations from captured pages to the master table. They do not read or write tables."""
