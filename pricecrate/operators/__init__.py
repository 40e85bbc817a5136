"""Site-agnostic DataFrame transformations.

Every operator assumes the data may be skewed, with a single key holding a large share of the rows.
"""
