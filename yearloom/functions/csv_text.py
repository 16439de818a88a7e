"""Strict parsing and validation of CSV text.

Spark's CSV reader tolerates stray quotes and parses ``7d``, ``NaN`` or ``12.5 `` as numbers. Such values
must be rejected in data from other teams, so fields and numbers are validated with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from yearloom.functions.numeric import is_finite

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers are
# possessive so that matching takes linear time and constant stack space on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_decimal(text: Column) -> Column:
    """Parse decimal notation as a finite double. Return null for any other text."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
