"""Column expressions for parsing and formatting the CSV dialect used in data folders.

Fields are comma-separated, and records end with LF or CRLF. A leading byte-order mark and empty
lines are skipped. A field that starts with a quote extends to its closing quote, with `""` as an
escaped quote. Other quotes, backslashes and spaces are literal. An empty field is null.

Spark's CSV source maps the columns of all files to a single header by position, and cannot detect
a file truncated inside a quoted field. These expressions handle both cases per file.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, DataType, DoubleType, NumericType

# Possessive quantifiers keep matching to linear time and constant stack space.
_FIELD_PATTERN = r'(?:"[^"]*")*+(?!")(?:[^,\r\n]+|\r(?!\n))*+'
_BOM_AND_BLANK_LINES_PATTERN = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*)"(?=("?))'


def first_record(content: Column) -> Column:
    """Extract a file's header, or an empty string if it is missing or has an unclosed quote."""
    return F.regexp_extract(
        content,
        rf"\A{_BOM_AND_BLANK_LINES_PATTERN}({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)",
        1,
    )


def split_records(content: Column, max_fields: Column) -> Column:
    """Split file content into raw records, including the header.

    A record with more than `max_fields` fields or an unclosed quote terminates the array with an
    empty string. This works as a sentinel because a valid record is never empty.
    """
    pattern = F.concat(
        F.lit(
            rf"\G{_BOM_AND_BLANK_LINES_PATTERN}(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"
        ),
        (max_fields - 1).cast("string"),
        F.lit(r"}+)(?:\r?\n|\z)|(?s:.+))"),
    )
    return F.regexp_extract_all(content, pattern, 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return ~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?:\r?\n)?\z")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def field_at(record: Column, position: Column) -> Column:
    """Extract the raw field at a 1-based position without parsing the rest of the record."""
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD_PATTERN},){{"),
        (position - 1).cast("string"),
        F.lit(rf"}}+({_FIELD_PATTERN})"),
    )
    return F.call_function("regexp_extract", record, pattern, F.lit(1))


def has_value(field: Column) -> Column:
    """Check whether a raw field has a non-empty value."""
    return ~field.isin("", '""')


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    between_quotes = F.substring_index(F.substring_index(field, '"', 2), '"', -1)
    return (
        F.when(~has_value(field), None)
        .when(~field.startswith('"'), field)
        .when(
            F.octet_length(between_quotes) + 2 == F.octet_length(field), between_quotes
        )
        .otherwise(F.regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2"))
    )


# The only accepted formats for each type. Spark's built-in casts are more lenient:
# they would accept `2024` as a date, `y` as true and `NaN` as a salary.
_TYPE_PATTERNS = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
}


def try_parse_value(text: Column, sql_type: str) -> Column:
    """Parse text as a SQL type, returning null instead of raising on invalid input."""
    if sql_type in _TYPE_PATTERNS:
        text = F.when(text.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z"), text)
    return text.try_cast(sql_type)


def format_record(values: Iterable[tuple[Column, DataType]]) -> Column:
    """Format a CSV record: numbers and booleans unquoted, nested values as JSON, text quoted."""

    def format_field(value: Column, data_type: DataType) -> Column:
        text = (
            value.cast("string")
            if isinstance(data_type, AtomicType)
            else F.to_json(value)
        )
        if isinstance(data_type, DoubleType):
            decimal_text = text.try_cast("decimal(38, 10)").cast("string")
            is_lossless = decimal_text.try_cast("double") == value
            return F.when(text.contains("E") & is_lossless, decimal_text).otherwise(
                text
            )
        if isinstance(data_type, NumericType | BooleanType):
            return text
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    fields = [format_field(*typed_value) for typed_value in values]
    # Write a null in a single-column record as `""`, since an empty line is skipped on read.
    return F.array_join(F.array(*fields), ",", "" if fields[1:] else '""')
