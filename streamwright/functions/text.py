"""Text expressions: word splitting, lengths, lenient numbers, case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text: optional sign, digits, optionally '.' and digits (the fraction is
# dropped toward zero).
_LENIENT_NUMBER = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
_OUTER_SPACE = r"^\s+|\s+$"


def split_words(col: Column | str) -> Column:
    """Split on each single space with the usual line-tokenizer rules.

    An empty string gives one empty token, a string of only spaces gives none, trailing
    empty tokens are dropped, leading and inner empty tokens are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (not UTF-16 units)."""
    return F.length(col)


def utf16_units(col: Column | str) -> Column:
    """Length in UTF-16 code units, as JVM strings count it (an emoji outside the basic
    plane counts two). Jobs use :func:`code_points`; this is for matching JVM lengths."""
    return F.floor(F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def lenient_int(col: Column | str) -> Column:
    """Read text as a 32-bit whole number, or null.

    White space around the number is ignored and a fraction is dropped toward zero, so
    ``' 42'`` gives 42 and ``'3.7'`` gives 3; exponents, words and values beyond 32 bits
    give null.
    """
    t = trim_space(col)
    whole = F.regexp_extract(t, _LENIENT_NUMBER, 1)
    return F.when(t.rlike(_LENIENT_NUMBER), whole.try_cast("int"))


def strip_non_alnum(col: Column | str) -> Column:
    """Remove leading and trailing characters that are not letters or digits."""
    return F.regexp_replace(col, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
