"""Parse CSV content stored in a column, where each row may have a different header.

`from_csv` requires a single schema and one record per row, so it cannot parse such a column.
Dialect: fields are comma-delimited; double-quoted fields may contain commas, line breaks and
doubled quotes; records end in LF or CRLF; empty lines and a leading byte-order mark are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_INTEGER_BIT = 1
_DECIMAL_BIT = 2
_BOOLEAN_BIT = 4
_TEXT_BIT = 8


def _strip_bom(content: Column) -> Column:
    has_bom = content.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)


def split_records(content: Column) -> Column:
    """Split file content into an array of records, starting with the header."""
    return F.regexp_extract_all(_strip_bom(content), F.lit(_NEXT_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return F.when(~record.contains('"'), F.split(record, ",")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def has_unclosed_quote(record_prefix: Column) -> Column:
    """Check whether a partial record ends inside a quoted field."""
    return record_prefix.rlike(_UNCLOSED_QUOTE_PATTERN)


def header_names(content: Column) -> Column:
    """Return the column names from the header, or an empty array if the file has no records."""
    header = F.regexp_extract(_strip_bom(content), _NEXT_RECORD_PATTERN, 1)
    return F.when(header != "", F.transform(split_fields(header), unquote)).otherwise(
        F.array()
    )


def inferred_type(value: Column) -> Column:
    """Aggregate to the narrowest matching type: `empty`, `bigint`, `double`, `boolean` or `string`."""
    type_mask = F.bit_or(
        F.when(value.rlike(_INTEGER), _INTEGER_BIT)
        .when(value.rlike(_DECIMAL), _DECIMAL_BIT)
        .when(value.rlike(_BOOLEAN), _BOOLEAN_BIT)
        .when(value.isNotNull(), _TEXT_BIT)
    )
    return (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask == _INTEGER_BIT, "bigint")
        .when(type_mask <= (_INTEGER_BIT | _DECIMAL_BIT), "double")
        .when(type_mask == _BOOLEAN_BIT, "boolean")
        .otherwise("string")
    )
