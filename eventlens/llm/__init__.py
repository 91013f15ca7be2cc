"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames; ``jobs`` applies them to a folder of
Parquet tables. Nothing outside this package imports it.
"""
