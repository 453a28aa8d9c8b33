"""Operators for preparing language-model training data at scale.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this package depends on it.
"""
