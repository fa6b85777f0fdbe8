"""Reusable DataFrame operators: sheet context, rules, lookups, group checks,
row numbering, graph walks and sketches."""
