"""Season definitions and expressions for finding the peak and trough seasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

SeasonCalendar = Mapping[str, Sequence[int]]

# The meteorological seasons of the northern hemisphere. Ties resolve to the season listed first.
SEASONS: SeasonCalendar = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

# Flag a country when weekly deaths in its peak and trough seasons differ by more than this.
ANOMALY_THRESHOLD = 1500


def comparable(value: Column) -> Column:
    """Round a mean to six decimals so that Spark's floating-point summation order cannot affect ties."""
    return F.round(value, 6)


def season_of(month: Column, seasons: SeasonCalendar = SEASONS) -> Column:
    """Return the season for a month number, or null if no season contains it."""
    return coalesce(
        *(when(month.isin(*months), name) for name, months in seasons.items())
    )


def season_values(seasons: SeasonCalendar = SEASONS) -> Column:
    """Combine the per-season columns into an ordered array of ``(season, value)`` structs."""
    return array(
        *(
            struct(lit(name).alias("season"), col(name).alias("value"))
            for name in seasons
        )
    )


def peak(pairs: Column) -> Column:
    """Return the first pair with the highest value, or null if all values are null."""
    values = transform(pairs["value"], comparable)
    return get(pairs, array_position(values, array_max(values)).cast("int") - 1)


def trough(pairs: Column) -> Column:
    """Return the first pair with the lowest value, or null if all values are null."""
    values = transform(pairs["value"], comparable)
    return get(pairs, array_position(values, array_min(values)).cast("int") - 1)


def get_season_value(pairs: Column, season: Column) -> Column:
    """Return the value for ``season``, or null if the season is null or unknown."""
    return try_element_at(map_from_entries(pairs), season)


def is_anomaly(index: Column, threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Check whether a seasonality index is strictly above the threshold. Returns null for a null index."""
    return comparable(index) > threshold
