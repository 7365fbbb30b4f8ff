"""Strict parsing of raw strings, distinguishing missing, valid and malformed values.

Spark's casts are too lenient for banking data: they accept ``12.5d`` as a number and ``y`` as
true. Every cast here is therefore guarded by a regex.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    lit,
    nullif,
    split,
    substring_index,
    translate,
    trim,
    when,
)

# The NA values recognised by pandas' CSV reader. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"[+-]?[0-9]++"
_INTEGER = _DIGITS + r"(?:\.0++)?"
_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# One bit per candidate type for type inference, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def missing_markers() -> Column:
    """Return `MISSING_MARKERS` as an array column. One string is much cheaper to send to the JVM."""
    return split(lit(",".join(MISSING_MARKERS)), ",")


def is_present(text: Column) -> Column:
    """Return whether the text is neither null nor a missing-value marker."""
    return text.isNotNull() & ~array_contains(missing_markers(), text)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(is_present(text), text)


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse the text as ``sql_type``, returning null if it is missing or malformed.

    Leading and trailing spaces are ignored except for strings. Integers are never cast through
    double, so ids keep full precision. ``17.0`` is accepted because tools without nullable
    integers write 17 that way.
    """
    match sql_type:
        case "string":
            return null_if_missing(text)
        case "bigint":
            digits = substring_index(text, ".", 1)
            return when(_matches_pattern(text, _INTEGER), digits.try_cast("bigint"))
        case "double":
            return when(_matches_pattern(text, _NUMBER), text.try_cast("double"))
        case "boolean":
            is_true = when(_matches_pattern(text, "(?i:true)|1"), True)
            return is_true.when(_matches_pattern(text, "(?i:false)|0"), False)
        case "date":
            return when(_matches_pattern(text, _DATE), text.try_cast("date"))
    raise ValueError(f"no text form is defined for type {sql_type}")


def is_parse_failure(text: Column, value: Column) -> Column:
    """Return whether the parsed ``value`` is null even though ``text`` is not missing."""
    return value.isNull() & is_present(text)


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with the text, or null if it is missing.

    Aggregate a column's masks with ``bit_and`` and pass the result to `narrowest_type`.
    """
    is_integer = _matches_pattern(text, _DIGITS) & text.try_cast("bigint").isNotNull()
    return (
        when(is_integer, _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(_matches_pattern(text, _NUMBER), _TYPE_BITS["double"])
        .when(_matches_pattern(text, "(?i:true|false)"), _TYPE_BITS["boolean"])
        .when(is_present(text), 0)
    )


def narrowest_type(mask: Column, n_records: Column) -> Column:
    """Infer a type name from an aggregated mask. As in pandas, all-missing columns are double."""
    type_name = when(n_records == 0, "string").when(mask.isNull(), "double")
    for sql_type, bit in _TYPE_BITS.items():
        type_name = type_name.when(mask.bitwiseAND(bit) != 0, sql_type)
    return type_name.otherwise("string")


def normalize_label(text: Column) -> Column:
    """Trim a manually entered label and convert its ASCII letters to uppercase."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def label_index(col_name: str, labels: Sequence[str]) -> Column:
    """Return the zero-based index of the normalized value in ``labels``, or null if not found."""
    position = array_position(lit(list(labels)), normalize_label(col(col_name)))
    return (nullif(position, lit(0)) - 1).cast("int")
