"""Text corpus preparation for language model training: extraction, filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package.
"""
