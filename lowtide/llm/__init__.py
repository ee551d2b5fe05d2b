"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a ``text`` column and, where documented, an integer ``doc_id``.
Nothing else in the library depends on this package.
"""
