"""Fuzzy attribution and external registry lookups for film and series titles."""
