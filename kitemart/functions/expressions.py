"""Column helpers shared by the jobs.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation; none calls back into Python per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _regex_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


# White space as Python's str.isspace() defines it (Unicode White_Space plus the
# ASCII separators), so that stripping in Spark matches stripping in Python.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
_WS = _regex_class(WHITESPACE)

# Every Unicode decimal digit (category Nd) and the ASCII digit of its value, so that
# integers typed in any script read as Python's int() reads them.
UNICODE_DIGITS = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd")
ASCII_OF_DIGITS = "".join(str(unicodedata.decimal(c)) for c in UNICODE_DIGITS)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP included)."""
    return F.regexp_replace(col, f"^[{_WS}]+|[{_WS}]+$", "")


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate texts, reading NULL parts as empty (never NULL as a whole)."""
    return F.concat_ws("", *cols)


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a missing part reads as empty, nothing trimmed."""
    return concat_skip_nulls(first, F.lit(" "), last)


def year_difference(later: Column, earlier: Column) -> Column:
    """Difference of calendar years, ignoring month and day; NULL if either is NULL."""
    return (F.year(later) - F.year(earlier)).cast("int")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "week")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(F.to_date(d), "month")


def mean_of_three(total: Column, precision: int = 20) -> Column:
    """``total / 3`` rounded half up to two places, as ``decimal(precision, 2)``."""
    exact = total.cast("decimal(38,0)") / F.lit(3).cast("decimal(1,0)")
    return F.round(exact, 2).cast(f"decimal({precision},2)")


def parse_int(text: Column) -> Column:
    """Read console-typed text as a 64-bit integer, the way Python's ``int()`` reads it.

    After stripping white space the text must be an optional sign and decimal digits
    of any script, with single underscores allowed between digits, and the value must
    fit in a signed 64-bit integer. Anything else gives NULL.
    """
    ascii_digits = F.translate(strip_text(text), UNICODE_DIGITS, ASCII_OF_DIGITS)
    well_formed = ascii_digits.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$")
    value = F.regexp_replace(ascii_digits, "_", "").try_cast("bigint")
    return F.when(well_formed, value)


def written_figure(text: Column) -> Column:
    """The whole number that a text such as ``~1,234,567`` or ``2.5 million`` states, else NULL.

    Allowed are a leading ``~``, digits that are plain or in groups of three with commas, and then nothing or a fraction
    of up to six digits, white space and ``million`` in any case. Numbers beyond 64 bits give NULL.
    """
    grammar = rf"(?i)^~?([0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})+)(?:(?:\.([0-9]{{1,6}}))?[{_WS}]+(million))?$"
    whole = F.translate(F.regexp_extract(text, grammar, 1), ",", "")
    # A million shifts the decimal point by six places, so the digits only need to be joined.
    shifted = F.when(F.regexp_extract(text, grammar, 3) != "", F.rpad(F.regexp_extract(text, grammar, 2), 6, "0")).otherwise("")
    digits = F.regexp_replace(F.concat(whole, shifted), "^0+(?=[0-9])", "")
    return F.when(whole != "", digits.try_cast("bigint"))


def json_text_kind(value: Column) -> Column:
    """The JSON kind of a variant value: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(value)
    return (F.when(F.is_variant_null(value), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def json_array_text(values: Column) -> Column:
    """JSON array text of an array of JSON texts, in the given order, ', ' between."""
    return F.concat(F.lit("["), F.array_join(values, ", "), F.lit("]"))


def json_is_valid(text: Column) -> Column:
    """True when ``text`` is one complete JSON value (RFC 8259), NULL for NULL.

    Spark's JSON readers accept text after the first value. So the text is parsed as the first
    of two array elements, the second being its own hash: that one is found in its place only
    if the text is exactly one value. Texts too large for a variant count as invalid.
    """
    check = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    return F.when(text.isNotNull(), F.coalesce(F.try_variant_get(pair, "$[1]", "bigint") == check, F.lit(False)))


def json_value(text: Column) -> Column:
    """The JSON text as a variant when it is strictly valid JSON, else NULL."""
    return F.when(json_is_valid(text), F.try_parse_json(text))
