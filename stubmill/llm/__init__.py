"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and packing.

This package depends on the library's shared helpers. No other part of the library depends on it.
"""
