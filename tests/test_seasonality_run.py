"""End-to-end tests of the seasonality pipeline using files on disk."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows, read_output_lines
from weekwave.cli import main
from weekwave.plans.seasonality_run import RunSettings, run_seasonality

# Synthetic counts. The weeks fall in months 1, 1, 2, 4, 7 and 10.
HEADER = "freq,sex,unit,geo\\TIME_PERIOD,2021-W01,2021-W02,2021-W06,2021-W14,2021-W27,2021-W40\n"
BODY = """\
W,F,NR,DE,1000,2000,3000,1000,500,800
W,M,NR,DE,2000,4000,3000,2000,1000,1600
W,T,NR,DE,3000,6000,6000,3000,1500,2400
W,T,NR,PL,2000,2000,2000,2000,500,500
W,T,NR,EL,:,12 p,,10.9,20,30
W,T,NR,EU27_2020,2,3,,,,
W,T,NR,UK,:,:,:,:,:,:
"""


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "weekly.csv"
    path.write_text(HEADER + BODY)
    return path


def list_panel_partitions(output_dir):
    return sorted(
        partition_dir.name for partition_dir in (output_dir / "panels").glob("panel=*")
    )


def test_writes_all_outputs_in_sorted_order(spark, like_a_cluster, source, tmp_path):
    output_dir = tmp_path / "out"
    results = run_seasonality(
        spark, str(source), str(output_dir), settings=RunSettings(panel_format="csv")
    )

    header = (
        "country,max_season,max_value,min_season,min_value,seasonality_index,is_anomaly"
    )
    summary_lines = read_output_lines(output_dir / "seasonality_by_season")
    assert summary_lines.count(header) > 1
    assert [line for line in summary_lines if line != header] == [
        "DE,Winter,3500.0,Summer,1000.0,2500.0,true",
        "PL,Winter,2000.0,Summer,500.0,1500.0,false",
        "EL,Autumn,30.0,Spring,10.0,20.0,false",
        "EU27_2020,Winter,2.5,Winter,2.5,0.0,false",
        "UK,,,,,,",
    ]

    monthly_lines = [
        line
        for line in read_output_lines(output_dir / "monthly_avg")
        if line != "country,month,avg_deaths"
    ]
    assert len(monthly_lines) == 20
    assert monthly_lines[3:8] == [
        "DE,7,1000.0",
        "DE,10,1600.0",
        "EL,1,",
        "EL,4,10.0",
        "EL,7,20.0",
    ]

    report_lines = read_output_lines(output_dir / "report")
    assert report_lines[:7] == [
        "=== RAPORT SEZONOWOŚCI DLA KAŻDEGO KRAJU ===",
        "",
        "Kraj: Germany",
        "  Sezon z najwyższą średnią zgonów: Winter (3500)",
        "  Sezon z najniższą średnią zgonów: Summer (1000)",
        "  Różnica sezonowa: 2500",
        "-----------------------------",
    ]
    assert report_lines[2::5] == [
        "Kraj: Germany",
        "Kraj: Poland",
        "Kraj: EL",
        "Kraj: EU",
        "Kraj: UK",
    ]
    assert report_lines[18].endswith("Winter (3)")
    assert collect_sorted_rows(results.read_report()) == list(
        enumerate(report_lines, 1)
    )

    assert list_panel_partitions(output_dir) == [
        "panel=DE",
        "panel=EU",
        "panel=PL",
        "panel=reszta",
    ]
    assert read_output_lines(output_dir / "panels/panel=EU") == [
        "series,date,deaths",
        "EU,2021-01-01,2",
        "EU,2021-01-08,3",
    ]
    assert results.read_panels().count() == 17


def test_rerun_fully_replaces_previous_output(spark, configure, source, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output_dir = tmp_path / "out"
    run_seasonality(spark, str(source), str(output_dir))
    source.write_text("2021-W30,country,2021-W01\n5,fr,8\n")
    results = run_seasonality(spark, str(source), str(output_dir))

    assert collect_sorted_rows(results.read_summary()) == [
        ("fr", "Winter", 8.0, "Summer", 5.0, 3.0, False)
    ]
    assert results.read_monthly().count() == 2
    assert len(read_output_lines(output_dir / "report")) == 7
    assert list_panel_partitions(output_dir) == ["panel=FR"]


def test_schema_inference_does_not_change_summary(spark, source, tmp_path):
    settings = RunSettings(csv_options={"inferSchema": True})
    summary_df = run_seasonality(
        spark, str(source), str(tmp_path / "out"), settings=settings
    ).read_summary()
    assert [row[5] for row in collect_sorted_rows(summary_df)] == [
        2500.0,
        20.0,
        0.0,
        1500.0,
        None,
    ]


def test_input_without_week_columns_fails_before_writing(spark, source, tmp_path):
    source.write_text("freq,sex,unit,geo\\TIME_PERIOD\nW,T,NR,DE\n")
    with pytest.raises(ValueError, match="No week column"):
        run_seasonality(spark, str(source), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_accepts_files_with_different_column_order(spark, source, tmp_path):
    header, *body = (HEADER + BODY).splitlines()
    (tmp_path / "in").mkdir()
    (tmp_path / "in/first half.csv").write_text("\n".join([header, *body[:2]]))
    reversed_column_lines = (
        ",".join(line.split(",")[::-1]) for line in [header, *body[2:]]
    )
    (tmp_path / "in/[rest] 50%.csv").write_text("\n".join(reversed_column_lines))
    single_file_run, multi_file_run = (
        run_seasonality(spark, str(path), f"{path}.out")
        for path in (source, tmp_path / "in")
    )
    assert collect_sorted_rows(multi_file_run.read_summary()) == collect_sorted_rows(
        single_file_run.read_summary()
    )
    assert collect_sorted_rows(multi_file_run.read_panels()) == collect_sorted_rows(
        single_file_run.read_panels()
    )


def test_rejects_files_with_mismatched_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("country,2021-W01\nDE,1\n")
    (tmp_path / "in/b.csv").write_text("country,2021-W30\nDE,2\n")
    with pytest.raises(ValueError, match="same columns"):
        run_seasonality(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_write_errors_are_raised(spark, source):
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_seasonality(spark, str(source), str(source / "below_a_file"))


def test_cli_run(spark, like_a_cluster, source, tmp_path, capsys):
    output_dir = tmp_path / "out"
    main(
        [
            "run",
            str(source),
            str(output_dir),
            "--language",
            "en",
            "--threshold",
            "10",
            "--single-report-file",
        ]
    )
    assert len(list((output_dir / "report").glob("part-*"))) == 1
    assert read_output_lines(output_dir / "report")[2:13:5] == [
        "Country: Germany",
        "Country: Poland",
        "Country: EL",
    ]
    assert "EL,Autumn,30.0,Spring,10.0,20.0,true" in read_output_lines(
        output_dir / "seasonality_by_season"
    )
    assert "seasonality_index" in capsys.readouterr().out


def test_cli_query_and_list(spark, data_dir, tmp_path, capsys):
    main(["query", "preview_top", data_dir, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
    main(["list"])
    assert "excess_episodes" in capsys.readouterr().out
