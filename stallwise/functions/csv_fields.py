"""Strict CSV field parsing.

Spark's CSV reader tolerates malformed quotes and numbers, and reads `""` as null. The loader has
to account for every line, so these expressions accept only RFC 4180 records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stallwise.sources.schemas import INTEGER, MONEY, TEXT, TIME

# Matches a quoted or unquoted field and its comma, anchored at the end of the previous match.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    INTEGER: r"-?[0-9]{1,9}",
    MONEY: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first malformed field."""
    matched = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), matched).otherwise(F.split(line, ","))


def is_fully_parsed(line: Column, fields: Column) -> Column:
    """Return whether the raw fields cover the entire line; false if quoting is malformed."""
    return F.array_join(fields, ",") == line


def field_text(raw_field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or the empty string if quoted."""
    inside_quotes = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    unescaped = F.replace(inside_quotes, F.lit('""'), F.lit('"'))
    return F.when(raw_field.startswith('"'), unescaped).when(raw_field != "", raw_field)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it does not match the type's format."""
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
