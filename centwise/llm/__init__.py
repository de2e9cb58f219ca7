"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only its documented
columns, so extra columns may have any name; filters pass them through unchanged.
"""
