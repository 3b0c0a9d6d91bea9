"""Operators that prepare training text: sharding, filtering, de-duplication, search and packing."""
