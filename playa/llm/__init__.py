"""Operators that prepare a text corpus for training language models. Nothing else in Playa depends on them.

Each document is a row with an integer ``doc_id`` and a ``text`` column. Unless an operator specifies otherwise, words
are delimited by ASCII whitespace, and lengths and offsets are measured in Unicode code points.
"""
