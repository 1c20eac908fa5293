"""Operators that prepare text, pages and vectors for language-model training.

Nothing else in the library imports this package.  Operators take and return
DataFrames; ``queries`` applies them to the tables of one folder.
"""
