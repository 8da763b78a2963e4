"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or web pages; ``reports`` applies them to the
tables of a store with production settings. Nothing else in the library imports
this subpackage.
"""
