"""Operators that prepare a text corpus for training language models.

Documents are passed as a DataFrame with ``doc_id`` and ``text`` columns. Other columns, regardless
of name, are either ignored or passed through. Spark handles partitioning and shuffling, and tasks
run vectorized numpy code on Arrow batches. Nothing else in the library depends on this package.
"""
