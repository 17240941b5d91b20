"""Spark jobs that prepare text for training language models: filtering, deduplication, mixing and tokenizing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library imports this subpackage.
"""
