"""Parse week labels (``YYYY-Wnn``) using the default or ISO calendar.

Monthly and seasonal profiles use the *default calendar*: week n starts 7 * (n - 1) days after 1 January,
so a regular week always starts in its labelled year. Distances between weeks always use ISO weeks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    lit,
    lpad,
    make_date,
    substring,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from weekwave.functions.cells import count_of, starts_with_digit

WEEKS_PER_YEAR = 365.25 / 7
WEEK_NUMBERS = range(1, 54)

# Fast path: a single set lookup lets nearly every label skip the general parser.
_PADDED_WEEK_NUMBERS = [f"{week:02d}" for week in WEEK_NUMBERS]

_WELL_FORMED_LABEL = r"\A\d{4}-W\d\d\z"
_WEEK_1_TO_52 = r"\A\d{4}-W(?:[1-4]\d|0[1-9]|5[0-2])\z"
_WEEK_53 = r"\A\d{4}-W53\z"
_WEEK_99 = r"\A\d{4}-W99\z"


def extract_year_text(label: Column) -> Column:
    """Return characters 1-4 of a label without validating them."""
    return substring(label, 1, 4)


def parse_week_number(label: Column) -> Column:
    """Parse characters 7-8 of a label using the ``count_of`` rules, so ``2020W12`` parses as week 2."""
    week_text = substring(label, 7, 2)
    return when(
        week_text.isin(_PADDED_WEEK_NUMBERS), week_text.try_cast("int")
    ).otherwise(count_of(week_text))


def parse_year_and_week(label: Column) -> tuple[Column, Column]:
    """Return the year and week as ints. Assumes the label is well formed."""
    return extract_year_text(label).try_cast("int"), substring(label, 7, 2).try_cast(
        "int"
    )


def week_start(year: Column, week: Column) -> Column:
    """Return the default-calendar start date of a week. There is no range check: week 99 falls in the next year."""
    return date_add(make_date(year, lit(1), lit(1)), (week - 1) * 7)


def parse_week_label(label: Column) -> dict[str, Column]:
    """Parse any label into ``year`` text, ``week_num`` and default-calendar ``date``; unparseable fields are null."""
    year = extract_year_text(label)
    week = parse_week_number(label)
    # A four-character string casts to a date only if it is all digits, giving 1 January of that year.
    year_start = when(starts_with_digit(label), year.try_cast("date"))
    return {
        "year": year,
        "week_num": week,
        "date": date_add(year_start, (week - 1) * 7),
    }


def week_date(label: Column) -> Column:
    """Return a label's default-calendar date, or null unless it has a four-digit year and a parseable week."""
    return parse_week_label(label)["date"]


def is_well_formed(label: Column) -> Column:
    """Check whether a label consists of four digits, ``-W`` and two digits."""
    return label.rlike(_WELL_FORMED_LABEL)


def is_numbered_week(label: Column) -> Column:
    """Check whether a label is well formed with a week from 01 to 53, regardless of the year."""
    return label.rlike(_WEEK_1_TO_52) | label.rlike(_WEEK_53)


def is_unknown_week(label: Column) -> Column:
    """Check whether a label is week 99, the sentinel for deaths whose week is unknown."""
    return label.rlike(_WEEK_99)


def is_iso_week(label: Column) -> Column:
    """Check whether a label is well formed and its week exists in that ISO year."""
    year, _ = parse_year_and_week(label)
    is_long_year = weekofyear(make_date(year, lit(12), lit(28))) == 53
    return label.rlike(_WEEK_1_TO_52) | (label.rlike(_WEEK_53) & is_long_year)


def iso_monday(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week. Week 1 is the week containing 4 January."""
    return date_add(trunc(make_date(year, lit(1), lit(4)), "week"), (week - 1) * 7)


def iso_week_index(year: Column, week: Column) -> Column:
    """Return the number of ISO weeks since 1970-W01, so consecutive weeks differ by one across year boundaries."""
    return ((unix_date(iso_monday(year, week)) + 3) / 7).cast("int")


def iso_label(week_index: Column) -> Column:
    """Format an ISO week index as a label. The week's Thursday determines its ISO year."""
    thursday = date_from_unix_date(week_index * 7)
    return concat(
        lpad(F.year(thursday).cast("string"), 4, "0"),
        lit("-W"),
        lpad(weekofyear(thursday).cast("string"), 2, "0"),
    )
