"""Operators that turn a corpus of raw documents into training data for language models.

They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Null text is treated as
an empty string, and empty input produces an empty result. See README.md in this directory for a guide.
"""
