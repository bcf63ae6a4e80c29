"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; ``queries`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
