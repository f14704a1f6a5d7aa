"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` (or ``pages``) table, as
functions over DataFrames, and an entry point taking ``(spark, sf_dir)`` that
applies it to a whole table with production settings.
"""
