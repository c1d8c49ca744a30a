"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and a function of ``(spark, root)`` that applies it to ``<root>/documents.parquet``. A null text
counts as an empty one unless a module says otherwise, and columns that an operator does not use are ignored.
"""
