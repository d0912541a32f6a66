"""Frequent pattern mining on baskets, and the related-item rules derived from those patterns."""
