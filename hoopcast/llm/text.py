"""Column expressions for words and lines, shared by the text operators.

White space is ASCII only: space, tab, newline, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_count(text: Column) -> Column:
    """Number of words as a long; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, every other character as it is.

    For text of ASCII characters alone, which one-byte characters show, the
    built-in ``lower`` does the same and is faster.
    """
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))
