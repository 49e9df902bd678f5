"""Reusable DataFrame transformations, and small aggregates that parameterise downstream steps."""
