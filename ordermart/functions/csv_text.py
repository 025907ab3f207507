"""SQL expressions that parse RFC 4180 records and cast fields to their declared types.

Spark's ``from_csv`` silently repairs malformed quoting and requires one column order for all rows.
These expressions reject malformed input, allow a header per row, and still support codegen.
Each function takes and returns a SQL expression string.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_COLUMN_NAME_PATTERN = r'(?:\w++|"\w++")'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Accepted format for each data type. Spark's casts alone would also accept whitespace, signs,
# exponents, partial dates and time zones.
VALUE_FORMATS = {
    IntegerType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
    TimestampNTZType: rf"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}
# Full-table exports contain full-precision timestamps.
EXPORT_FORMATS = {
    **VALUE_FORMATS,
    TimestampNTZType: rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?",
}


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def split_record(text: str) -> str:
    """Split a record into fields, preserving quotes; null unless it is one well-formed record."""
    has_special_chars = " OR ".join(
        f"contains({text}, chr({ord(char)}))" for char in '"\r\n'
    )
    is_well_formed = _full_match_sql(text, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return f"""CASE
        WHEN NOT ({has_special_chars}) THEN split({text}, ',')
        WHEN {is_well_formed} THEN regexp_extract_all({text} || ',', r'({_FIELD_PATTERN}),', 1)
    END"""


def clean_header(text: str) -> str:
    """Strip the BOM and quotes from a header; null if it quotes anything but column names."""
    without_bom = (
        f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"
    )
    is_well_formed = _full_match_sql(
        text, f"{BYTE_ORDER_MARK}?{_COLUMN_NAME_PATTERN}(?:,{_COLUMN_NAME_PATTERN})*+"
    )
    return f"""CASE
        WHEN NOT contains({text}, '"') THEN {without_bom}
        WHEN {is_well_formed} THEN replace({without_bom}, '"')
    END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field; null if it is empty, whether quoted or not."""
    inside_quotes = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE
        WHEN {field} = '' OR {field} = '""' THEN NULL
        WHEN startswith({field}, '"') THEN replace({inside_quotes}, '""', '"')
        ELSE {field}
    END"""


def parse_value(
    text: str, data_type: DataType, formats: dict[type, str] = VALUE_FORMATS
) -> str:
    """Parse text as ``data_type``; null if the format is invalid or the cast fails."""
    if isinstance(data_type, StringType):
        return text
    matches_format = _full_match_sql(text, formats[type(data_type)])
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS {data_type.simpleString()}) END"
