"""The retail revenue and supply chain dashboard."""
