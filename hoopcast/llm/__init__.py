"""Preparation of large text corpora for language-model training.

Every module holds one operator that works on DataFrames of documents
(``doc_id``, ``text``, ``source``, ...) or of embeddings; ``queries`` applies
each to a whole table. The rest of the library does not use this subpackage.
"""
