"""LLM-based resolution of brands that have no match in the brand master."""
