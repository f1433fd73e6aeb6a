"""Predictive models trained on historical data and evaluated on held-out data."""
