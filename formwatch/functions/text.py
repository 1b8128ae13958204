"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_nfc():
    # Defined inside a factory so the function ships to Python workers by value and
    # needs no import of this package there.
    def nfc(values):
        import unicodedata
        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    # The function is deterministic, but it is declared otherwise so that the optimizer
    # keeps it where it is written: a predicate using it is not pushed below an
    # aggregation onto every input row.
    return F.pandas_udf(nfc, T.StringType()).asNondeterministic()


# Unicode NFC normalization, one Arrow batch at a time.
nfc = _make_nfc()
