"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator; ``jobs`` applies them to a directory of tables. Documents have
``doc_id`` and ``text`` columns, and embeddings have ``vec_id`` and ``embedding`` columns. A *word* is a sequence
of characters other than ASCII whitespace. Nothing else in the library depends on this package.
"""
