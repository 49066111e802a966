"""Corpus preparation for language model training: identification, deduplication, tokenization, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``, and embeddings are rows with an integer ``vec_id`` and
an ``embedding``. Operators that add columns overwrite input columns of the same name and preserve all others.
"""
