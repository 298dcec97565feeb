"""Text normalization for search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keyword_udf():
    # Defined inside a function so that the UDF ships to Python workers by
    # value and needs no import of this package there.
    def normalize(texts):
        import unicodedata

        def one(text):
            composed = unicodedata.normalize("NFC", text)
            spaced = " ".join(composed.split())
            # Lower-case each character on its own: no case folding and no
            # context-dependent forms, so "ß" stays "ß".
            return "".join(ch.lower() for ch in spaced)

        return texts.map(one, na_action="ignore")

    # The function is deterministic; marking it otherwise keeps the optimizer
    # from copying its call into filters it infers across a join, where it
    # would run once per row instead of once per distinct text.
    return F.pandas_udf(normalize, T.StringType()).asNondeterministic()


def normalize_keyword(text: Column) -> Column:
    """NFC form, trimmed, inner white space runs made one space, lower case.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF; callers apply it to distinct keyword texts.
    """
    return _keyword_udf()(text)
