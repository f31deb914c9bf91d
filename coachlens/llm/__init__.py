"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on a ``documents`` table (doc_id, text, lang,
source, n_chars) and the query that applies it to a data folder.
"""
