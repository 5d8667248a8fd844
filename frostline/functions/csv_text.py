"""Strict, line-based CSV parsing and formatting as column expressions.

Fields are comma-separated. A field may be quoted, with embedded quotes doubled, and must be quoted if it contains
a comma or a quote. Any other quote makes the line malformed.

Spark's CSV reader applies one header to all files and tolerates stray quotes. Incoming files each have their own
header, and malformed lines must be reported, so they are parsed with these expressions instead. All regex
quantifiers are possessive, so matching takes linear time and cannot overflow the stack on a long field.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

from frostline.schemas import DATE, DOUBLE, LONG, TEXT

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_TYPE_PATTERNS = {
    DOUBLE: r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+",
    LONG: r"[+-]?+\d++",
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
}


def split_lines(content: Column) -> Column:
    """Split file content into non-empty lines on LF or CRLF, stripping a leading byte order mark."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return array_remove(
        split(replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")), "\n"), ""
    )


def truncate_after_first_line(content: Column) -> Column:
    """Truncate file content after its first non-empty line."""
    return regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?+\n)*+[^\n]*+\n?+", 0)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote neither encloses a field nor is escaped in one."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line, quoting any that a reader would otherwise split or strip characters from."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(f'[,"\r{_BYTE_ORDER_MARK}]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or does not match that type's format.

    Surrounding spaces are ignored for ids, dates and numbers but preserved for text. Numbers must be finite.
    """
    if data_type == TEXT:
        return when(text != "", text)
    value = text.try_cast(data_type)
    if data_type not in _TYPE_PATTERNS:
        return value
    is_well_formed = text.rlike(rf"\A *+{_TYPE_PATTERNS[data_type]} *+\z")
    return when(
        (
            is_well_formed & (F.abs(value) < math.inf)
            if data_type == DOUBLE
            else is_well_formed
        ),
        value,
    )
