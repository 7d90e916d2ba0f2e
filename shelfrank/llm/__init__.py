"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of corpus tables, and ``corpus_pipeline`` at the repository top
chains five of them.
"""
