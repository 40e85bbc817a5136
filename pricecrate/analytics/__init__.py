"""Price analyses of the master archive.

Each module provides DataFrame transformations and jobs that apply them to a data folder.
The files in ``sql`` are reference implementations in plain DuckDB SQL; the tests compare the two.
"""
