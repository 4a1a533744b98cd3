"""Operators that turn a text corpus into language-model training data.

DataFrame operators read only their documented columns and ignore all others, regardless of name. Operators that
evaluate individual texts take a column and return a column. Nothing else in the library depends on this package.
"""
