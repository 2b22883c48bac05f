"""Join-key text functions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# The code points that Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_key(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; nothing else changes (case, accents)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def fold_text(s: str | None) -> str | None:
    """Canonical decomposition, combining marks dropped, then lower case."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").lower()


def fold_name(names: Column | str) -> Column:
    """Vectorised :func:`fold_text` as an Arrow UDF; Spark has no built-in Unicode normalisation.

    The function is built at call time and imports only the standard library, so it
    is shipped to executors with the task and needs no copy of this package there.
    """
    names = F.col(names) if isinstance(names, str) else names

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            return "".join(ch for ch in ud.normalize("NFD", s) if ud.category(ch) != "Mn").lower()

        return values.map(one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(names)
