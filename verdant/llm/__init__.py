"""Preparation of text for language-model training: filters, deduplication, packing, token files.

Nothing else in the library imports this package, so it can be left out.
"""
