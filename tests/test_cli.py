"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from concilio.cli import discover_jobs, main, parse_setting
from tests.helpers import table, collect_sorted_tuples


@pytest.mark.parametrize(
    "text, value",
    [
        ("85", 85),
        ("false", False),
        ("a=b", "a=b"),
        ("2025-06-30", date(2025, 6, 30)),
        ('["BRL", "2025-06-30"]', ["BRL", date(2025, 6, 30)]),
        ("@json:dumps", json.dumps),
    ],
)
def test_parse_setting_infers_value_type(text, value):
    assert parse_setting(f"name={text}") == ("name", value)


def test_lists_every_job_with_its_description(capsys):
    main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_query_without_explicit_outputs_is_written_under_job_name(spark, tmp_path):
    table(spark, "service_calls", []).write.parquet(f"{tmp_path}/service_calls.parquet")
    main(
        [
            "rate_calendar_status",
            "--data",
            str(tmp_path),
            "--out",
            str(tmp_path),
            "--set",
            "run_date=2025-01-06",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/rate_calendar_status")
    assert collect_sorted_tuples(output_df, "week_date", "status") == [
        (date(2025, 1, 6), "missing")
    ]


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["brand_standardize", "--data=.", "--out=.", "--set=typo=1"]],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
