"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and the query that applies it to a folder of
Parquet tables. Nothing outside this package imports it.
"""
