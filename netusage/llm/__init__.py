"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  ``jobs`` applies them to a folder of stored tables.
"""
