"""Operators that preprocess text, web pages and vectors for language model training.

Each operator takes DataFrames and the names of its input columns, and is unaffected by other columns.
See README.md in this directory for details. No other part of the library depends on this package.
"""
