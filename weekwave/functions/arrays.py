"""Per-row statistics for small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright


def median_of_sorted(values: Column) -> Column:
    """Return the median of an ascending array, averaging the two middle values if its length is even."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
