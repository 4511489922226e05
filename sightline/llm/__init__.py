"""Corpus preparation for language-model training: cleaning, deduplication, mixing, encoding.

Every operator takes and returns DataFrames. Functions named after a job take
``(spark, root)`` and read their tables below ``root``.
"""
