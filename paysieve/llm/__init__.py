"""Operators that turn a table of documents into language-model training data.

A document is a row with an integer ``doc_id`` and a ``text``. Nothing else in paysieve imports this package.
"""
