"""Pieces of DuckDB SQL shared by the statements that stand beside the queries."""


def count_sql(text: str) -> str:
    """The count that a cell holds."""
    return rf"""CASE WHEN regexp_full_match({text}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d*)[[:space:]]*')
        THEN TRY_CAST(if(contains({text}, '-'), '-0', '0') || regexp_extract(split_part({text}, '.', 1), '\d+') AS INT)
        END"""


def date_sql(label: str) -> str:
    """The default date of a week label."""
    return rf"""CASE WHEN regexp_matches({label}, '^\d{{4}}')
        THEN make_date(TRY_CAST({label}[1:4] AS INT), 1, 1) + 7 * ({count_sql(f"{label}[7:8]")} - 1) END"""


def parsed_sql(cells: str) -> str:
    """The non-null ``cells`` with a count, a date and a month."""
    return f"""(SELECT *, month(date)::INT AS month FROM (
        SELECT * REPLACE ({count_sql("deaths")} AS deaths), {date_sql("week_label")} AS date
        FROM {cells} WHERE deaths IS NOT NULL))"""


def monthly_sql(parsed: str, keys: str = "country") -> str:
    """Monthly means."""
    return f"(SELECT {keys}, month, count(deaths) AS n_counts, avg(deaths) AS avg_deaths FROM {parsed} GROUP BY ALL)"


SEASON = """CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring'
    WHEN month <= 8 THEN 'Summer' WHEN month <= 11 THEN 'Autumn' END"""


def seasonal_sql(monthly: str, keys: str = "country") -> str:
    """Season means of monthly means."""
    return f"(SELECT {keys}, {SEASON} AS season, avg(avg_deaths) AS season_avg_deaths FROM {monthly} GROUP BY ALL)"


def summary_sql(monthly: str, keys: str = "country") -> str:
    """The peak-and-trough summary of monthly means."""
    return f"""(
        SELECT {keys}, top.s AS max_season, top.v AS max_value, low.s AS min_season, low.v AS min_value,
            top.v - low.v AS seasonality_index, round(top.v - low.v, 6) > 1500 AS is_anomaly
        FROM (
            SELECT {keys},
                first(pair ORDER BY round(pair.v, 6) DESC, place) FILTER (place > 0 AND pair.v IS NOT NULL) AS top,
                first(pair ORDER BY round(pair.v, 6), place) FILTER (place > 0 AND pair.v IS NOT NULL) AS low
            FROM (
                SELECT *, {{'s': season, 'v': season_avg_deaths}} AS pair,
                    list_position(['Winter', 'Spring', 'Summer', 'Autumn'], season) AS place
                FROM {seasonal_sql(monthly, keys)})
            GROUP BY {keys}))"""


def latest_sql(
    rows: str, keys: str, order: str = "published_at DESC, cell_id DESC"
) -> str:
    """The first of ``rows`` by ``order`` for each key."""
    return f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def points_sql(parsed: str) -> str:
    """The plottable rows with their series and panel."""
    return f"""(SELECT *, if(series IN ('EU', 'PL', 'FR', 'DE'), series, 'reszta') AS panel FROM (
        SELECT *, {SERIES} AS series FROM {parsed}
        WHERE country IS NOT NULL AND date IS NOT NULL AND deaths IS NOT NULL))"""


def iso_label_sql(day: str) -> str:
    """The label of the ISO week that holds a day."""
    return f"printf('%04d-W%02d', isoyear({day}), week({day}))"


SERIES = """CASE WHEN upper(country) IN ('EU', 'EU27_2020') THEN 'EU'
    WHEN upper(country) IN ('PL', 'FR', 'DE') THEN upper(country) ELSE country END"""

SEASONALITY_RANK = "row_number() OVER (ORDER BY round(seasonality_index, 6) DESC NULLS LAST, country NULLS LAST)"
MONTHLY_RANK = "row_number() OVER (ORDER BY country NULLS FIRST, month NULLS FIRST)"

WIDE_CELLS = """(
    SELECT nullif(geo_time_period, '') AS country, nullif(sex, '') AS sex,
        name[2:5] || '-W' || name[7:8] AS week_label, deaths
    FROM (UNPIVOT weekly_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo_time_period)) INTO NAME name VALUE deaths)
    WHERE deaths <> '')"""

PARSED_WIDE = parsed_sql(WIDE_CELLS)
PARSED_FEED = parsed_sql("weekly_cells")
WIDE_MONTHLY = monthly_sql(PARSED_WIDE)
FEED_MONTHLY = monthly_sql(PARSED_FEED)
WIDE_SUMMARY = summary_sql(WIDE_MONTHLY)
FEED_SUMMARY = summary_sql(FEED_MONTHLY)

IS_ISO_WEEK = r"""CASE WHEN regexp_full_match(week_label, '\d{4}-W\d\d')
    THEN TRY_CAST(week_label[7:8] AS INT) BETWEEN 1 AND week(make_date(TRY_CAST(week_label[1:4] AS INT), 12, 28))
    ELSE false END"""

# The parsed feed rows of real ISO weeks, with their year, week number and Monday.
ISO_ROWS = f"""(
    SELECT *, TRY_CAST(week_label[1:4] AS INT) AS year, TRY_CAST(week_label[7:8] AS INT) AS week_num,
        date_trunc('week', make_date(year, 1, 4))::DATE + 7 * (week_num - 1) AS monday
    FROM {PARSED_FEED} WHERE {IS_ISO_WEEK})"""

TOTAL_ROWS = f"(SELECT * FROM {ISO_ROWS} WHERE sex = 'T' AND country IS NOT NULL AND deaths IS NOT NULL)"
TOTALS = latest_sql(TOTAL_ROWS, "country, week_label")

# Every release line with its fields. A quote that is left open is closed at the end of the line.
SPLIT_LINES = """(
    SELECT *, [replace(field[:-2], '"', '') FOR field IN regexp_extract_all(
        line_text || repeat('"', (len(line_text) - len(replace(line_text, '"', ''))) % 2) || ',',
        '(?:[^,"]|"[^"]*")*,')] AS fields
    FROM extract_lines)"""

IDENTIFIER_NAMES = r"('freq', 'sex', 'unit', 'country', 'geo\TIME_PERIOD')"

HEADERS = rf"""(
    SELECT file_id, fields AS names,
        coalesce(list_position(fields, 'geo\TIME_PERIOD'), list_position(fields, 'country')) AS key_no
    FROM {SPLIT_LINES} WHERE line_no = 1)"""

USABLE_FILES = f"(SELECT extract_files.* FROM extract_files JOIN {HEADERS} USING (file_id) WHERE key_no IS NOT NULL)"

RELEASE_CELLS = f"""(
    SELECT * FROM (
        SELECT file_id, line_no, generate_subscripts(names, 1)::INT AS field_no,
            nullif(fields[list_position(names, 'sex')], '') AS sex, nullif(fields[key_no], '') AS country,
            unnest(names) AS week_label, unnest(fields) AS deaths
        FROM {SPLIT_LINES} JOIN {HEADERS} USING (file_id) WHERE line_no <> 1 AND key_no IS NOT NULL)
    WHERE week_label NOT IN {IDENTIFIER_NAMES} AND deaths <> '')"""
