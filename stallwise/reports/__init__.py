"""Analyses of the marketplace. Each takes a `Marketplace` and returns a DataFrame."""
