"""Parsing the feed's minutes text into decimal minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and
# digits on at least one side of the point.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def parse_minutes(raw: Column | str) -> Column:
    """Minutes played from clock text such as ``34:12`` or ``28.5``.

    Surrounding whitespace is stripped. NULL, empty text and ``nan`` in any
    case give NULL. Text with a colon splits at the first colon into
    ``minutes + seconds / 60`` (seconds are not range-checked; a sign applies
    to the minutes only); both parts must be plain numbers. Any other text
    must itself be a plain number. Everything else (``DNP``, ``inf``, ``12d``,
    ``PT34M12.00S``, ``1:02:03``) is NULL.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    colon = F.instr(text, ":")
    head = F.substring_index(text, ":", 1)
    tail = F.substr(text, colon + F.lit(1))
    clock = F.when(_is_number(head) & _is_number(tail),
                   head.cast("double") + tail.cast("double") / F.lit(60.0))
    plain = F.when(_is_number(text), text.cast("double"))
    return (F.when(raw.isNull() | (text == "") | (F.lower(text) == "nan"), F.lit(None))
            .when(colon > 0, clock)
            .otherwise(plain)).cast("double")
