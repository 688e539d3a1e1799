"""Operators that prepare training text: extraction, filtering, deduplication, encoding and auditing."""
