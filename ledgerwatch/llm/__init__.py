"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and, where
it needs them, ``lang`` and ``source``); :mod:`ledgerwatch.llm.jobs` applies them to a
folder of tables. Nothing else in the library imports this package.
"""
