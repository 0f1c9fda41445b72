"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A *word* is a
run of characters other than ASCII whitespace (space, and tab through carriage return).

Nothing else in the library imports this subpackage. It requires the ``llm`` extra.
"""
