"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they
require, so additional columns with any name are allowed. Null text is treated as an empty string. The ``jobs`` module
applies each operator to the tables in a directory.
"""
