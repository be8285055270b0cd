"""Analyse gaps, outliers, trends and change points in the output of ``get_latest_weekly_totals``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from weekwave.functions.arrays import median_of_sorted
from weekwave.functions.seasons import comparable
from weekwave.functions.weeks import iso_label
from weekwave.operators.filtering import with_columns_no_pushdown

EU_AGGREGATE = "EU27_2020"


def _country_week_window() -> WindowSpec:
    return Window.partitionBy("country").orderBy("week_index")


def find_reporting_gaps(totals: DataFrame) -> DataFrame:
    """Find the ranges of missing ISO weeks between each country's reported totals."""
    week_index = col("week_index")
    next_index = col("next_index")
    return (
        totals.withColumn("next_index", lead(week_index).over(_country_week_window()))
        .filter(next_index - week_index > 1)
        .select(
            "country",
            iso_label(week_index + 1).alias("first_week"),
            iso_label(next_index - 1).alias("last_week"),
            (next_index - week_index - 1).alias("n_weeks"),
        )
    )


def fill_gaps(totals: DataFrame) -> DataFrame:
    """Return every ISO week from a country's first total to its last, linearly interpolating missing weeks."""
    week_index = col("week_index")
    deaths = col("deaths").cast("double")
    spans = totals.withColumns(
        {
            "span": coalesce(
                lead(week_index).over(_country_week_window()) - week_index, lit(1)
            ),
            "rise": coalesce(
                lead(deaths).over(_country_week_window()) - deaths, lit(0.0)
            ),
        }
    )
    step = col("step")
    return spans.withColumn("step", explode(sequence(lit(0), col("span") - 1))).select(
        "country",
        when(step == 0, col("week_label"))
        .otherwise(iso_label(week_index + step))
        .alias("week_label"),
        (deaths + col("rise") * step / col("span")).alias("deaths"),
        (step > 0).alias("is_filled"),
    )


def detect_local_outliers(
    totals: DataFrame, half_window: int = 6, min_totals: int = 7, threshold: float = 5
) -> DataFrame:
    """Return totals more than ``threshold`` median absolute deviations (MAD) from the rolling median (Hampel filter).

    The window spans ``half_window`` weeks on each side. The MAD is floored at 1, so that a
    nearly constant series does not flag every small change.
    """
    window_values = col("nearby")
    median = col("local_median")
    abs_deviation = F.abs(col("deaths") - median)
    windowed = totals.withColumn(
        "nearby",
        collect_list("deaths").over(
            _country_week_window().rangeBetween(-half_window, half_window)
        ),
    )
    candidates = (
        with_columns_no_pushdown(
            windowed.filter(size(window_values) >= min_totals),
            nearby=sort_array(window_values),
        )
        .withColumn("local_median", median_of_sorted(window_values))
        .filter(abs_deviation > threshold)
    )
    return (
        with_columns_no_pushdown(
            candidates,
            deviations=sort_array(
                transform(window_values, lambda total: F.abs(total - median))
            ),
        )
        .withColumn("local_mad", median_of_sorted(col("deviations")))
        .filter(abs_deviation > threshold * col("local_mad"))
        .select("country", "week_label", "deaths", "local_median", "local_mad")
    )


def decompose_classical(
    totals: DataFrame, half_window: int = 26, min_totals: int = 48
) -> DataFrame:
    """Decompose totals into a centred moving-average trend, a seasonal component per week number and a remainder."""

    def moving_sum(value: Column) -> Column:
        # Spark recomputes a sliding frame for every row; two cumulative sums cost one addition each.
        sum_through_end = F.sum(value).over(
            _country_week_window().rangeBetween(Window.unboundedPreceding, half_window)
        )
        sum_before_start = F.sum(value).over(
            _country_week_window().rangeBetween(
                Window.unboundedPreceding, -half_window - 1
            )
        )
        return sum_through_end - coalesce(sum_before_start, lit(0))

    deaths, trend = col("deaths"), col("trend")
    adjusted = deaths - col("seasonal")
    return (
        totals.withColumns(
            {"nearby_sum": moving_sum(deaths), "n_nearby": moving_sum(lit(1))}
        )
        .withColumn(
            "trend",
            when(col("n_nearby") >= min_totals, col("nearby_sum") / col("n_nearby")),
        )
        .withColumn(
            "seasonal",
            avg(deaths - trend).over(Window.partitionBy("country", "week_num")),
        )
        .withColumns({"adjusted": adjusted, "remainder": adjusted - trend})
        .select(
            "country",
            "week_label",
            "deaths",
            "trend",
            "seasonal",
            "adjusted",
            "remainder",
        )
    )


def compute_lead_lag(
    totals: DataFrame,
    aggregate_code: str = EU_AGGREGATE,
    max_lag: int = 8,
    min_pairs: int = 52,
) -> DataFrame:
    """Find the lag in weeks at which each country correlates best with the aggregate; positive means the country lags.

    The aggregate is one series, at most 53 rows for each four-digit year, so it is safe to broadcast.
    """
    lags = explode(sequence(lit(-max_lag), lit(max_lag))).alias("lag")
    reference_series = totals.filter(col("country") == aggregate_code).select(
        "week_index", col("deaths").alias("leader")
    )
    correlations = (
        totals.filter(col("country") != aggregate_code)
        .repartition("country")
        .select("country", "deaths", "week_index", lags)
        .withColumn("week_index", col("week_index") - col("lag"))
        .join(broadcast(reference_series), "week_index")
        .groupBy("country", "lag")
        .agg(
            count("*").cast("int").alias("n_pairs"),
            covar_pop("deaths", "leader").alias("covariance"),
            sqrt(var_pop("deaths") * var_pop("leader")).alias("spread"),
        )
        .filter((col("n_pairs") >= min_pairs) & (col("spread") > 0))
        .withColumn("correlation", col("covariance") / col("spread"))
    )
    best_lag = max_by(
        struct(col("lag").alias("best_lag"), "correlation", "n_pairs"),
        struct(comparable(col("correlation")), -col("lag")),
    )
    return (
        correlations.groupBy("country")
        .agg(best_lag.alias("best"))
        .select("country", "best.*")
    )


def detect_level_shifts(totals: DataFrame, min_segment_size: int = 52) -> DataFrame:
    """Find the least-squares change point that splits each series into two constant levels; ties go to the earliest.

    With k totals summing to A before the change point and m summing to B after it, the squared error falls by
    (m*A - k*B)^2 / (k*m*(k+m)). Candidates are selected in floating point, then ranked by integer division.
    """
    preceding_window = _country_week_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = _country_week_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    k, m, a, b = (
        col(name) for name in ("n_before", "n_after", "sum_before", "sum_after")
    )
    gain = F.pow(m * a - k * b, 2) / (k * m)
    candidates = (
        totals.withColumns(
            {
                "n_before": count("*").over(preceding_window),
                "sum_before": F.sum("deaths").over(preceding_window),
                "n_all": count("*").over(full_window),
                "sum_all": F.sum("deaths").over(full_window),
            }
        )
        .withColumns({"n_after": col("n_all") - k, "sum_after": col("sum_all") - a})
        .filter((k >= min_segment_size) & (m >= min_segment_size))
        .withColumn("best_gain", F.max(gain).over(full_window))
        .filter(gain >= col("best_gain") * (1 - 1e-12))
    )
    contrast = (m * a - k * b).cast("decimal(19,0)")
    remainder = (contrast * contrast) % (k * m)
    exact_gain = struct(
        (contrast * contrast - remainder) / (k * m),
        remainder.cast("double") / (k * m),
        -k,
    )
    change_point = struct(
        col("week_label").alias("break_week"),
        k.cast("int").alias("n_before"),
        m.cast("int").alias("n_after"),
        (a / k).alias("mean_before"),
        (b / m).alias("mean_after"),
    )
    return (
        candidates.groupBy("country")
        .agg(max_by(change_point, exact_gain).alias("cut"))
        .select("country", "cut.*")
    )
