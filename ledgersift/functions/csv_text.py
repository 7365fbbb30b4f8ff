"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks
and doubled quotes; quotes elsewhere and backslashes are literal characters. Records end with LF
or CRLF. The patterns use possessive quantifiers, so they run in linear time and do not overflow
the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED = rf'(?:{_OPEN_QUOTE}")?+'
_FIELD = rf"{_QUOTED}[^,]*+"
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def is_blank(record: Column) -> Column:
    """Return whether a record is empty or only spaces. Blank records are not treated as data."""
    return trim(record) == ""


def records(content: Column) -> Column:
    """Split file content into non-blank records, stripping line endings and the byte-order mark."""
    matches = regexp_extract_all(content, lit(_BYTE_ORDER_MARK + _RECORD), 1)
    return F.filter(matches, lambda record: ~is_blank(record))


def first_record(content: Column) -> Column:
    """Return a file's first non-blank record without parsing the rest, or null if there is none."""
    record = regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}(?: *+\r?\n)*+{_RECORD}", 1)
    return when(~is_blank(record), record)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into unquoted values. Most records have no quotes and use a plain split."""
    unquoted = transform(split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def opens_quoted_field(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    unclosed_quote_pattern = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
    return line.contains('"') & line.rlike(unclosed_quote_pattern)


def leaves_field_open(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field also ends inside any quoted field."""
    return ~line.contains('"') | opens_quoted_field(concat(lit('"'), line))
