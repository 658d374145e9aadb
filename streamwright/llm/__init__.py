"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
whole tables. Nothing else in the library imports this package.
"""
