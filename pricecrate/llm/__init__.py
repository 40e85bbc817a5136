"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Null text is always treated as an empty string. Operators
that add columns overwrite existing columns of the same name and preserve all others.
"""
