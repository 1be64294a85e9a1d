"""Operators that turn a text corpus into language-model training data.

The rest of the library does not depend on this package. ``jobs`` applies each operator to a
folder of tables; the other modules take and return DataFrames.
"""
