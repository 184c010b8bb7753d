"""Line-level validation and parsing of bar CSV files loaded as text.

Spark's CSV reader is too permissive for an all-or-nothing load: it skips blank lines, parses
`7.25d` as a number and does not report which line was malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.schemas import RAW_BARS, TEXT_WIDTHS

_QUOTED_CHARACTER = r'(?:[^"]|"")'
_ANY_FIELD = rf'(?:"{_QUOTED_CHARACTER}*+"|(?!")[^,]*+)'
_NUMBER = r" *+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?inf) *+"
_NUMBER_FIELD = rf'(?:{_NUMBER}|"(?:{_NUMBER})?"|)'


def _text_field_pattern(width: int) -> str:
    return rf'(?:"{_QUOTED_CHARACTER}{{0,{width}}}+"|(?!")[^,]{{0,{width}}}+)'


_FIELD_PATTERNS = {
    name: (
        _text_field_pattern(TEXT_WIDTHS[name]) if name in TEXT_WIDTHS else _NUMBER_FIELD
    )
    for name in RAW_BARS.names
}


def _line_pattern(*checked_fields: str) -> str:
    """Build a regex matching seven-field lines in which `checked_fields` are well-formed."""
    patterns = (
        _FIELD_PATTERNS[name] if name in checked_fields else _ANY_FIELD
        for name in _FIELD_PATTERNS
    )
    return "^" + ",".join(patterns) + r"\z"


def split_data_lines(content: Column) -> Column:
    """Split a file into an array of lines, skipping the header. A trailing newline is optional."""
    lines = F.split(content, r"\r?\n")
    return F.slice(lines, 2, F.size(lines) - 1 - content.endswith("\n").cast("int"))


def is_valid_line(line: Column) -> Column:
    """Check that a line has seven fields, with valid numbers and strings within length limits."""
    return line.rlike(_line_pattern(*_FIELD_PATTERNS))


def line_error(line: Column) -> Column:
    """Return a line's first validation error, or null if it is valid."""
    error = F.when(is_valid_line(line), None).when(
        ~line.rlike(_line_pattern()), "not seven fields"
    )
    for name in _FIELD_PATTERNS:
        reason = "is too long" if name in TEXT_WIDTHS else "is not a number"
        error = error.when(~line.rlike(_line_pattern(name)), f"{name} {reason}")
    return error


def split_fields(line: Column) -> Column:
    """Split a valid line into an array of unquoted fields."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),"))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def bar_columns(fields: Column) -> list[Column]:
    """Cast `split_fields` output to the seven raw columns by position. Empty fields become null."""
    columns = []
    for position, column in enumerate(RAW_BARS):
        text = F.get(fields, position)
        columns.append(
            F.when(text != "", text.try_cast(column.dataType)).alias(column.name)
        )
    return columns


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
