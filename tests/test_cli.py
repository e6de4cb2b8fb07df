"""Test the command-line interface."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from daybook.catalog import discover_entry_points
from daybook.cli import main
from tests.support import to_multiset


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_entry_points()) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_options(spark, odd_dir, warehouse_dir, capsys):
    options = [
        "--warehouse-dir",
        warehouse_dir,
        "--span",
        "2031-05-01,2031-05-02,2031-01-01",
    ]
    main(["calendar_build_day_shift", "--source-dir", odd_dir, *options])
    assert "20310502" in capsys.readouterr().out
    assert Path(warehouse_dir, "calendar").is_dir()


def test_report_writes_output_and_fails_if_it_exists(spark, odd_dir, tmp_path):
    output = str(tmp_path / "report")
    arguments = [
        "top_failing_scripts",
        "--source-dir",
        odd_dir,
        "--top",
        "1",
        "--output",
        output,
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    assert {row.rank_no for row in spark.read.parquet(output).collect()} == {1}


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_report_round_trips_through_non_parquet_formats(
    spark, odd_dir, tmp_path, file_format
):
    output = str(tmp_path / "report")
    report_name = "month_end_close"
    main(
        [
            report_name,
            "--source-dir",
            odd_dir,
            "--output",
            output,
            "--format",
            file_format,
        ]
    )
    df = discover_entry_points()[report_name](spark, odd_dir)
    assert to_multiset(
        spark.read.load(output, file_format, df.schema, header=True)
    ) == to_multiset(df)


def test_job_requires_warehouse_dir(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["calendar_build", "--source-dir", odd_dir])
    assert "required: --warehouse-dir" in capsys.readouterr().err
