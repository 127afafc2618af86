"""Operators that prepare text corpora and their embeddings for model training.

Each module holds one operator with a general interface over DataFrames and one query
of ``(spark, root)`` that applies it to a whole table under ``root``.
"""
