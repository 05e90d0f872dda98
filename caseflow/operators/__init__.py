"""Reusable DataFrame operators: relational helpers, case lookups, audits, statistics."""
