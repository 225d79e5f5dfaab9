"""Operators that prepare training text: filters, deduplication, scoring and encoding."""
