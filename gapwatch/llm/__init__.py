"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with a ``doc_id``
and a ``text`` column, plus the packaged job that applies it to the
``documents`` table of a folder.  Nothing else in the library imports this
subpackage.
"""
