"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and next to it the job that applies it to whole tables.  Nothing
else in the library imports this package.
"""
