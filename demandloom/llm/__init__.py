"""Operators that turn a raw text corpus into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``. Other columns never affect processing,
regardless of name: reporting operators drop them, and operators that filter or rewrite documents pass them
through. Nothing outside this package depends on it.
"""
