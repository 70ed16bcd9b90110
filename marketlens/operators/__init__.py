"""Reusable DataFrame operators: latest versions, ranking, graph walks, as-of lookups."""
