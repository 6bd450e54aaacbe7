"""Character limits of the current-state table and lossy UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fits(value: str | Column, max_chars: int) -> Column:
    """True when the value, once trailing spaces (U+0020) are removed, has at most ``max_chars``
    code points; null values fit."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | (F.char_length(F.rtrim(v)) <= max_chars)


def cut(value: str | Column, max_chars: int) -> Column:
    """The value cut to ``max_chars`` code points when it fits, else unchanged.

    A value that fits loses only trailing spaces."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(fits(v, max_chars), F.substring(v, 1, max_chars)).otherwise(v)


def utf8_text(value: str | Column) -> Column:
    """Bytes read as UTF-8, each ill-formed sequence replaced by U+FFFD; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))
