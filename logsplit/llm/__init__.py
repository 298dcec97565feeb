"""Corpus preparation for language-model training.

Each module holds one operator: a function from a DataFrame of documents
(``doc_id, text`` and any further columns) to a DataFrame. ``queries`` applies
them to the tables of a data folder. Nothing outside this package imports it.

Rules that all operators share: a null text counts as the empty text, a null or
repeated ``doc_id`` is an ordinary value (one result row per input row unless
the operator says otherwise), and columns that an operator does not need are
ignored whatever their names.
"""
