"""Restartable multi-step jobs that write tables: loads, merges and report runs."""
