"""Test streaming queries with out-of-order input, post-write failures and restarts. Malformed input is synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from concilio.sources.tables import Tables
from concilio.streaming import brands, queries, viewing
from tests.helpers import START_TIME, table, collect_sorted_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input table as a single Parquet file."""

    def append_rows(name, *rows, **common_values):
        table(spark, name, rows, **common_values).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{name}.parquet")

    return append_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query: query(spark, str(tmp_path), f"{tmp_path}/out")


def test_late_arriving_earlier_row_updates_brand_match(deliver, run, monkeypatch):
    keys_per_call = []
    original_match_variants = brands.match_variants

    def spy_match_variants(variants, known_brands):
        keys_per_call.append(
            [key for (key,) in collect_sorted_tuples(variants, "brand_key")]
        )
        return original_match_variants(variants, known_brands)

    monkeypatch.setattr(brands, "match_variants", spy_match_variants)
    deliver("brand_master", {"brand_alias": "Norvik", "advertiser": "Halden"})
    deliver(
        "ad_brands",
        {"row_id": 5, "feed_brand": "Zarzal"},
        {"row_id": 6, "feed_brand": "Norvik"},
    )
    columns = ("brand_key", "n", "match_scope")
    assert collect_sorted_tuples(run(queries.stream_brand_matching), *columns) == [
        ("NORVIK", 1, "brand"),
        ("ZARZAL", 1, None),
    ]
    deliver(
        "ad_brands",
        {"advertiser": "n/a"},
        {"advertiser": "Halden SA"},
        feed_brand="ZARZAL",
    )
    assert collect_sorted_tuples(run(queries.stream_brand_matching), *columns) == [
        ("NORVIK", 1, "brand"),
        ("ZARZAL", 2, "advertiser"),
    ]
    deliver("ad_brands", {"row_id": 9, "feed_brand": "norvik", "advertiser": "Other"})
    assert collect_sorted_tuples(run(queries.stream_brand_matching), *columns) == [
        ("NORVIK", 2, "brand"),
        ("ZARZAL", 2, "advertiser"),
    ]
    assert keys_per_call == [["NORVIK", "ZARZAL"], ["ZARZAL"]]


@pytest.mark.parametrize(
    "query, source",
    [
        (queries.stream_brand_matching, "ad_brands"),
        (queries.stream_missing_id_queue, "viewing"),
        (queries.stream_viewing_id_coverage, "viewing"),
        (queries.stream_report_arrivals, "landing_files"),
        (queries.stream_daily_rates, "service_calls"),
    ],
)
def test_stream_starts_with_empty_source(tmp_path, deliver, run, query, source):
    for name in (source, "brand_master", "titles"):
        (tmp_path / f"{name}.parquet").mkdir()
    initial_df = run(query)
    assert collect_sorted_tuples(initial_df) == []
    deliver(source, {"feed_brand": "n/a"} if source == "ad_brands" else {})
    assert run(query).dtypes == initial_df.dtypes


def test_missing_id_queue_deduplicates_views(deliver, run):
    view = {"view_id": 7, "received_at": START_TIME}
    earlier_time = datetime(2020, 1, 1)
    deliver("viewing", view, view, {"external_id": ""})
    run(queries.stream_missing_id_queue)
    deliver("viewing", view, {"view_id": 8, "received_at": earlier_time})
    assert collect_sorted_tuples(run(queries.stream_missing_id_queue)) == [
        (None, None, None, None, 2, earlier_time, START_TIME)
    ]


def test_coverage_is_idempotent_on_batch_replay(spark, tmp_path, deliver, run):
    deliver("titles", {"title_id": "tt1"})
    deliver("viewing", {"external_id": "tt1"}, {}, viewed_at=START_TIME)
    deliver(
        "viewing",
        {"external_id": "tt1"},
        {},
        {"external_id": ""},
        {"viewed_at": None},
        viewed_at=START_TIME,
    )
    tables = Tables(spark, str(tmp_path))
    job = viewing.id_coverage(
        tables.stream("viewing", files_per_batch=1), tables["titles"], f"{tmp_path}/out"
    )

    def fail_after_writing(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("stopped")

    with pytest.raises(StreamingQueryException):
        replace(job, on_batch=fail_after_writing).catch_up()
    expected = [(None, None, 1, 1, 0, 0), (START_TIME.date(), None, 3, 1, 1, 1)]
    assert collect_sorted_tuples(run(queries.stream_viewing_id_coverage)) == expected


def test_only_newer_file_replaces_report(spark, tmp_path, deliver, run):
    def make_landing_file(file_id, file_name, day, *weeks):
        text = (
            "\n\n\nweek,gross\n" + "\n".join(f"{week},1" for week in weeks)
            if weeks
            else "<html>"
        )
        return {
            "file_id": file_id,
            "file_name": file_name,
            "landed_at": datetime(2025, 1, day),
            "file_text": text,
        }

    first_batch = [
        make_landing_file(file_id, name, 5, 1, 2)
        for file_id, name in enumerate(("shrinks", "breaks", "stays"))
    ]
    deliver("landing_files", *first_batch, folder="weekly")
    assert run(queries.stream_report_arrivals).count() == 6
    second_batch = [
        make_landing_file(3, "shrinks", 5, 9),
        make_landing_file(4, "breaks", 6),
        make_landing_file(5, "stays", 4, 8),
    ]
    deliver("landing_files", *second_batch, folder="weekly")
    weeks = collect_sorted_tuples(
        run(queries.stream_report_arrivals), "file_name", "week_no"
    )
    assert weeks == [("shrinks", 9), ("stays", 1), ("stays", 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unreadable_reports"), "file_name"
    ) == [("breaks",)]


def test_stale_quote_is_counted_but_does_not_overwrite_rate(
    spark, tmp_path, deliver, run
):
    def make_service_call(call_id, epoch_seconds, rate):
        payload = {
            "success": True,
            "timestamp": epoch_seconds,
            "quotes": {"USDBRL": rate},
        }
        return {"call_id": call_id, "reply": json.dumps(payload)}

    deliver(
        "service_calls",
        make_service_call(5, 86_399, 0),
        {"call_id": 6, "reply": '{"success": tr'},
        service="rates_live",
    )
    run(queries.stream_daily_rates)
    second_batch = [
        make_service_call(7, 100, 1.0),
        make_service_call(4, 86_399, 2.0),
        make_service_call(8, 86_400, 3.0),
        make_service_call(9, 86_401, None),
    ]
    deliver("service_calls", *second_batch, service="rates_live")
    daily_rates = collect_sorted_tuples(
        run(queries.stream_daily_rates), "rate_date", "rate", "n_quotes"
    )
    assert daily_rates == [(date(1970, 1, 1), 0.0, 3), (date(1970, 1, 2), 3.0, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/failed_rate_calls"), "call_id"
    ) == [(6,)]
