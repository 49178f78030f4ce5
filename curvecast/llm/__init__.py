"""Operators that turn a text corpus into training data for language models.

Documents have an integer ``doc_id`` column and a ``text`` column. Operators select only the columns they need, so
extra input columns never cause name collisions. Null text is treated as an empty string.
"""
