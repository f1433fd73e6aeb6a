"""Prepare text corpora for language models: extract, filter, deduplicate, mix, encode and pack.

Nothing else in the library depends on this package.
"""
