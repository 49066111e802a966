"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires one schema for all files and doesn't expose a record's field count. These
expressions provide that count and preserve quoted line breaks exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# A field is zero or more quoted segments, then unquoted text up to a comma or line ending. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Zero or more complete fields, followed by one with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'


def split_records(content: Column) -> Column:
    """Split file content into an array of record strings, header first, skipping the BOM and empty lines.

    A quote that is never closed in the file is treated as a literal, so its record ends at the end of the line.
    """
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field strings."""
    unquoted_fields = transform(_extract_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(
        record.contains('"'), array_size(_extract_raw_fields(record))
    ).otherwise(comma_count + 1)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    record = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), record.rlike(_UNCLOSED_QUOTE_PATTERN)).otherwise(
        starts_in_quotes
    )


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
