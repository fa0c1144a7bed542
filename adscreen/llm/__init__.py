"""Operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames, reads only the columns listed in its docstring, and
ignores all others. Nothing else in the library depends on this package.
"""
