"""Item-affinity analytics on Spark: similar items, related products and the jobs that refresh them."""

__version__ = "0.1.0"
