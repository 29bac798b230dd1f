"""Reusable DataFrame transformations that tolerate skewed keys."""
