"""Parse and normalize hierarchical variable names such as ``Capacity|Electricity|Wind``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_count,
    substring_index,
    translate,
    trim,
    when,
)

SEPARATOR = "|"


def get_topic(variable: Column) -> Column:
    """Return the first segment of the name, or the whole name if it has no separator."""
    return substring_index(variable, SEPARATOR, 1)


def get_depth(variable: Column) -> Column:
    """Return the number of segments in the name."""
    return regexp_count(variable, lit(r"\|")) + 1


def get_ancestor(variable: Column, depth: Column) -> Column:
    """Truncate the name to its first ``depth`` segments."""
    return call_function("substring_index", variable, lit(SEPARATOR), depth)


def parent(variable: Column) -> Column:
    """Return the name without its last segment, or null for a top-level name."""
    return when(
        variable.contains(SEPARATOR), get_ancestor(variable, get_depth(variable) - 1)
    )


def normalize_name(variable: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Other characters are unchanged."""
    return translate(trim(variable), string.ascii_uppercase, string.ascii_lowercase)
