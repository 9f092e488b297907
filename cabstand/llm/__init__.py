"""Corpus preparation for language model training: archives, filtering, deduplication and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Metric
operators return ``doc_id`` and their computed columns; operators that filter documents or trim
text preserve the input columns. Additional input columns may have any name.
"""
