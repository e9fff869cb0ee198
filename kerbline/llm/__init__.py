"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns one; ``jobs`` applies them to the tables in a data directory. Unless
documented otherwise, an operator preserves all input rows and columns, and an output column replaces an input column
of the same name. The rest of the library does not depend on this package.
"""
