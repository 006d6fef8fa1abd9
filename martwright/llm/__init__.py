"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``source`` and any further columns); ``queries`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
