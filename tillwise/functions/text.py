"""Normalizing free text into comparable keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c) -> Column:
    """Inner runs of white space become one space; outer white space is removed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def text_key(c) -> Column:
    """Trimmed, lower-cased text with inner white space collapsed; Unicode kept as is."""
    return F.lower(collapse_spaces(c))


def lower_trim(c) -> Column:
    return F.lower(F.trim(_col(c)))


def upper_trim(c) -> Column:
    return F.upper(F.trim(_col(c)))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def reason_key(c) -> Column:
    """Refund reason key: normalized text, 'unknown' for null or empty reasons."""
    return F.coalesce(empty_to_null(text_key(c)), F.lit("unknown"))


def op_kind(c) -> Column:
    """Change-feed operation read trimmed and case-insensitive."""
    return lower_trim(c)
