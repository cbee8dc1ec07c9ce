"""Operators that prepare text corpora for language model training. See this package's README.

They build on the library's shared helpers, and nothing else in the library depends on them.
"""
