"""Reusable DataFrame operators: alias joins, routing, deduplication, graph components, HTML items."""
