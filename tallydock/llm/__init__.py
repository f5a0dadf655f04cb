"""Corpus preparation for language-model training: filtering, deduplication and output formats.

Spark handles partitioning, shuffles and joins. Each task processes text in batches of a few
megabytes with Arrow and NumPy. Nothing else in the library depends on this package.
"""
