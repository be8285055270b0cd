"""End-to-end pipeline from a wide CSV input to monthly means, season summary, report and chart data."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weekwave.functions.panels import DEFAULT_LAYOUT, PanelLayout
from weekwave.functions.seasons import ANOMALY_THRESHOLD, SEASONS, SeasonCalendar
from weekwave.operators.profiles import compute_monthly_means, summarise_seasons
from weekwave.operators.report import POLISH, Wording
from weekwave.operators.reshape import parse_wide
from weekwave.operators.series import build_wide_chart_points
from weekwave.plans.results import ResultFolder
from weekwave.sources.country_names import create_european_names_df
from weekwave.sources.csv_files import read_wide_csv
from weekwave.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run; ``csv_options`` are passed to Spark's CSV reader."""

    seasons: SeasonCalendar = field(default_factory=lambda: SEASONS)
    threshold: float = ANOMALY_THRESHOLD
    wording: Wording = POLISH
    layout: PanelLayout = DEFAULT_LAYOUT
    panel_format: str = "parquet"
    single_report_file: bool = False
    csv_options: Mapping[str, str | bool] = field(default_factory=dict)


def _run_writes_concurrently(
    spark: SparkSession, *write_fns: Callable[[], None]
) -> None:
    """Run independent writes concurrently so that their small final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    for future in futures:
        future.result()


def run_seasonality(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    country_names: DataFrame | None = None,
    settings: RunSettings = RunSettings(),
) -> ResultFolder:
    """Analyse the wide CSV at ``input_path`` and overwrite all results in ``output_dir``.

    ``country_names`` is a ``(country, country_name)`` lookup table for the report; it defaults to the built-in one.
    Only the small monthly table is checkpointed: re-reading the input for the charts is cheaper than
    materialising all of its cells.
    """
    results = ResultFolder(
        spark, output_dir, settings.panel_format, settings.single_report_file
    )
    country_names = (
        create_european_names_df(spark) if country_names is None else country_names
    )
    wide = read_wide_csv(spark, input_path, **settings.csv_options)
    cells = parse_wide(wide)

    def write_tables_and_report() -> None:
        monthly_means = checkpoint_dataframe(compute_monthly_means(cells))
        summary = summarise_seasons(
            monthly_means, seasons=settings.seasons, threshold=settings.threshold
        )
        _run_writes_concurrently(
            spark,
            lambda: results.write_monthly(monthly_means),
            lambda: results.write_summary(summary),
            lambda: results.write_report(summary, country_names, settings.wording),
        )

    def write_panels() -> None:
        results.write_panels(build_wide_chart_points(wide, settings.layout))

    _run_writes_concurrently(spark, write_tables_and_report, write_panels)
    return results
