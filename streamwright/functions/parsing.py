"""Validation and conversion expressions for delimited and JSON text.

JSON is parsed once into a variant; field types are then checked against the JSON types a
record schema expects, so a number where text is expected (or text where a number is
expected) is caught instead of being silently converted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 instant with an explicit offset: 2026-03-02T00:10:38.399Z
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$"
# English month abbreviation, day of one or two digits, four-digit year: Jan 1 2000
MONTH_DAY_YEAR_TEXT = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}$"

_INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def fields(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field."""
    return F.split(col, re.escape(sep), -1)


def field(arr: Column, i: int) -> Column:
    """The i-th (0-based) element of an array, or null past the end."""
    return F.get(arr, i)


def strict_int(col: Column, type_name: str = "bigint") -> Column:
    """Base-10 integer text to a number; anything else, or an overflow, gives null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(type_name))


def strict_decimal(col: Column) -> Column:
    """Plain decimal text (no exponent, no words) to a double, else null."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def iso_date(col: Column) -> Column:
    """yyyy-MM-dd text naming a real calendar day, else null."""
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def month_day_year(col: Column) -> Column:
    """'Jan 1 2000' or 'Jan 01 2000' to a date, else null."""
    return F.when(col.rlike(MONTH_DAY_YEAR_TEXT), F.try_to_date(col, "MMM d yyyy"))


def iso_instant(col: Column) -> Column:
    """ISO-8601 instant text with an offset to a timestamp, else null."""
    return F.when(col.rlike(ISO_INSTANT_TEXT), col.try_cast("timestamp"))


# --- JSON -----------------------------------------------------------------------------

#: Follows every JSON text that is parsed, to tell where its value ends.
_END = "end of text"


def parse_json(col: Column | str) -> Column:
    """Parse JSON text into a variant; malformed text, or text after the value, gives null.

    The parser stops at the end of the first value, so the text is parsed as the first element of a
    list whose second and last element is known.
    """
    text = F.col(col) if isinstance(col, str) else col
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def only_value(p: Column) -> Column:
        whole = (F.try_variant_get(p, "$[1]", "string") == _END) & F.variant_get(p, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(p, "$[0]", "variant"))

    return F.get(F.transform(F.array(pair), only_value), F.lit(0))  # the list makes Spark parse only once


def member(v: Column, path: str) -> Column:
    """A member of a parsed JSON value, as a variant (null when absent)."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), VOID (JSON null), OBJECT<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object. Renders the value's schema, so prefer :func:`parsed_object` on whole lines."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def parsed_object(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (into ``v``) and is a JSON object: its first non-blank is '{'."""
    return v.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMBER_KINDS), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_INTEGER_KINDS), F.lit(False))


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(kind(v) == F.lit("VOID"), F.lit(False))


def has_member(v: Column, path: str) -> Column:
    """True when the object has the member, even when its value is JSON null."""
    return member(v, path).isNotNull()


def as_type(v: Column, type_name: str) -> Column:
    """Convert a variant to a Spark type, null when it does not convert."""
    return F.try_variant_get(v, "$", type_name)


def typed_member_ok(v: Column, json_type: str) -> Column:
    """A present, non-null member has the expected JSON type ('string', 'number', 'integer')."""
    check = {"string": is_string, "number": is_number, "integer": is_integer}[json_type]
    return is_absent_or_null(v) | check(v)
