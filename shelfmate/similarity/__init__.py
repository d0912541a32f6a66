"""Exact and approximate similarity between the rows of a matrix."""
