"""Operators that turn a raw text corpus into training data for language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``. They select their inputs
explicitly, so other columns of any name never affect a result and pass through filters unchanged.
"""
