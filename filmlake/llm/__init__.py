"""Operators that turn a web-scale text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""
