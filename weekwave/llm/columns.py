"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element when used in an array lambda."""
    return transform(array(value), lambda x: body(x))[0]


def fields(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike ``struct.*``, this avoids re-evaluation by later filters."""
    return inline(array(struct))


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
