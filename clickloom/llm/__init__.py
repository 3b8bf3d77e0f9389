"""Operators that turn a text corpus into training data for language models.

They read the columns ``doc_id`` (an integer) and ``text`` and, unless documented otherwise, ignore all
others. Words are delimited by ASCII whitespace, and null text is treated as an empty string.
"""
