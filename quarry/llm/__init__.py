"""Operators that prepare text corpora for training language models.

Every operator takes ``documents``-like frames (``doc_id``, ``text`` and
whatever else they carry) and returns a frame; ``queries`` holds the thin
jobs that apply them to whole tables.
"""
