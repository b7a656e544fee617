"""Operators that prepare large text corpora for language-model training.

Every operator takes a ``documents`` table (``doc_id``, ``text`` and, for mixing,
``source``), reads only those columns and returns new columns beside ``doc_id``, so extra
columns never clash. Nothing else in the library imports this package.
"""
