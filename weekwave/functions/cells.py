"""Column expressions for parsing raw cell values.

Published tables mix numbers with markers such as ``:`` (not available) and ``12 p`` (provisional).
None of these expressions raises on such text, with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# In Java regexes \s and \d match ASCII only, so a no-break space is not treated as whitespace.
_SIGNED_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?|\.)\d*+\s*+\z"
_INTEGER_PART = r"(?s)\A\s*(?<sign>[+-]?)(?<digits>\d*).*"
_MISSING_MARKER = r"\A\s*+:"
_FLAGGED_COUNT = r"\A\s*+\d++ [a-z]++\s*+\z"


def starts_with_digit(text: Column) -> Column:
    """Check for a leading ASCII digit with a range comparison (``:`` follows ``9`` in code-point order)."""
    return (text >= "0") & (text < ":")


def _parse_unsigned_int(text: Column) -> Column:
    """Parse a digits-only string as an int, returning null for anything else.

    Requiring a digit at both ends rules out the signs and whitespace that the cast would accept, at half
    the cost of a regex. Markers and decimals are excluded up front because failed casts are slow.
    """
    ends_with_digit = lit("0123456789").contains(substring(text, -1, 1))
    return when(
        starts_with_digit(text) & ends_with_digit & ~text.contains("."),
        text.try_cast("int"),
    )


def count_of(cell: Column) -> Column:
    """Parse a plain signed decimal as an int, ignoring surrounding whitespace and truncating toward zero.

    Returns null for any other text and for values that overflow 32 bits.
    """
    integer_part = when(
        cell.rlike(_SIGNED_DECIMAL),
        regexp_replace(cell, _INTEGER_PART, "${sign}0${digits}"),
    )
    return coalesce(_parse_unsigned_int(cell), integer_part.try_cast("int"))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, matching how a CSV reader handles empty fields."""
    return when(text != "", text)


def cell_class(cell: Column) -> Column:
    """Classify a cell as ``null``, ``readable``, ``marker`` (``:``), ``flagged`` (``12 p``) or ``other``."""
    return (
        when(cell.isNull(), "null")
        .when(count_of(cell).isNotNull(), "readable")
        .when(cell.rlike(_MISSING_MARKER), "marker")
        .when(cell.rlike(_FLAGGED_COUNT), "flagged")
        .otherwise("other")
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields on commas outside double quotes, dropping the quotes.

    Splitting on quotes puts the unquoted segments at even indices. Their commas are replaced with quotes,
    which can no longer occur in any field and are therefore safe to use as the delimiter.
    """
    segments = transform(
        split(line, '"'),
        lambda text, i: when(i % 2 == 0, replace(text, lit(","), lit('"'))).otherwise(
            text
        ),
    )
    return when(line.contains('"'), split(array_join(segments, ""), '"')).otherwise(
        split(line, ",")
    )
