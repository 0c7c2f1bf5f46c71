"""Reusable DataFrame transformations. This package does not publish tables."""
