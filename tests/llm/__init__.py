"""Corpus operator tests, checked against plain Python, the tokenizers library and round trips."""
