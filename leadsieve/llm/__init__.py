"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in the library depends on this subpackage.
"""
