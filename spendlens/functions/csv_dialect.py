"""Column expressions to parse and serialize the CSV dialect used for table import and export.

Records follow RFC 4180 and whitespace is preserved. Unquoted ``NULL`` is null, while ``"NULL"``
and empty fields are strings. Spark's CSV reader cannot distinguish these, repairs malformed quoting
and parses numbers leniently, so it would accept invalid records and alter valid ones.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

NULL = "NULL"
LINE_END = "\r\n"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'{_UNCLOSED_FIELD_PATTERN}"|[^",\r\n]*+'

# The only accepted number and date formats.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]+",
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]{1,2})?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_valid_record(text: Column) -> Column:
    """Check whether the text is a complete record with valid quoting."""
    return concat(text, lit(",")).rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+{_UNCLOSED_FIELD_PATTERN}\z")


def count_delimiters(text: Column) -> Column:
    """Count the commas outside quotes."""
    return length(regexp_replace(text, '"[^"]*+"?|[^",]++', ""))


def blank_quoted_fields(line: Column) -> Column:
    """Replace quoted fields with empty fields. Any remaining quote indicates malformed quoting."""
    quoted_pattern = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"(?![^,])'
    return when(line.contains('"'), regexp_replace(line, quoted_pattern, "")).otherwise(
        line
    )


def split_record(line: Column) -> Column:
    """Split a record into fields, parsing unquoted ``NULL`` as null. Return null if malformed."""
    terminated = concat(line, lit(","))
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = when(is_plain, split(line, ",")).when(
        is_valid_record(line),
        regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1),
    )
    return transform(fields, _parse_field)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )


def render_record(columns: Iterable[StructField]) -> Column:
    """Serialize a row as a CSV record without a line terminator."""
    return concat_ws(
        ",", *[coalesce(_render_field(column), lit(NULL)) for column in columns]
    )


def _parse_field(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != NULL, field)


def _render_field(column: StructField) -> Column:
    text = col(column.name).cast("string")
    if isinstance(column.dataType, StringType):
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        has_special_chars = reduce(or_, (text.contains(char) for char in ',"\r\n'))
        return when(text.isin("", NULL) | has_special_chars, quoted).otherwise(text)
    if isinstance(column.dataType, DecimalType) and column.dataType.scale == 2:
        return when(text.endswith("0"), left(text, length(text) - 1)).otherwise(text)
    return text
