"""Tests for readers, writers and the shared checkpoint directory."""

from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from concilio.session import build_session
from concilio.sources import landing, sinks
from concilio.sources.delimited import Field, Layout, malformed
from concilio.sources.tables import Tables
from concilio.sources.versioned import UpsertTable, VersionedTable
from concilio.sources.warehouse import Connection, literal_table, tagged
from concilio.workspace import (
    checkpoint,
    run_concurrently,
    output_folder,
    get_shared_dir,
)
from tests.helpers import table, collect_sorted_tuples

LAYOUT = Layout(
    [
        Field("day", "date"),
        Field("title", required=True),
        Field("n", "int", headers=["count"]),
    ],
    1,
)


def make_files_df(spark, **file_contents):
    return spark.createDataFrame(
        list(file_contents.items()), "file_name string, file_text string"
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    # The malformed files are synthetic test data.
    files_df = make_files_df(
        spark,
        quoted='\N{BYTE ORDER MARK}note\r\n" Title ",COUNT\r\n"a, ""b""",1\r\n\r\n"",x\r\n pad ,\r\nonly\r\n5" disk,2',
        reordered="\nday,extra,title\n1/2/2025,,c\n1/2/2025,,c\n,,,\r",
        html="<html>\n<p>Session expired</p>\n</html>",
        short="note",
        missing=None,
    )
    assert collect_sorted_tuples(LAYOUT.records(files_df)) == [
        ("quoted", 3, None, 'a, "b"', 1),
        ("quoted", 5, None, None, None),
        ("quoted", 6, None, " pad ", None),
        ("quoted", 8, None, '5" disk', 2),
        ("reordered", 3, date(2025, 1, 2), "c", None),
        ("reordered", 4, date(2025, 1, 2), "c", None),
    ]
    assert collect_sorted_tuples(malformed(LAYOUT.lines(files_df))) == [
        ("quoted", 7, "only"),
        ("reordered", 5, ",,,"),
    ]
    headers = dict(collect_sorted_tuples(LAYOUT.unreadable(files_df)))
    assert headers == {
        "html": ["<p>Session expired</p>"],
        "missing": None,
        "short": None,
    }


def test_long_quoted_field_is_not_truncated(spark):
    title = 'say "so", ' * 20_000
    text = '\ntitle\n"' + title.replace('"', '""') + '"'
    assert collect_sorted_tuples(
        LAYOUT.records(make_files_df(spark, long=text)), "title"
    ) == [(title,)]


def test_selects_latest_delivery_per_file(spark):
    latest_landed_at = datetime(2025, 6, 1)
    rows = [
        {"landed_at": latest_landed_at, "file_text": "old"},
        {"landed_at": latest_landed_at, "file_text": "é"},
        {"file_text": "early"},
    ]
    landing_df = table(spark, "landing_files", rows, folder="weekly", file_name="a.csv")
    assert collect_sorted_tuples(
        landing.get_latest_files(landing.deliveries(landing_df, "weekly")), "file_text"
    ) == [("é",)]
    assert collect_sorted_tuples(landing.build_file_inventory(landing_df)) == [
        ("weekly", "a.csv", 3, 2, latest_landed_at, 2)
    ]


def test_read_folder_includes_hidden_and_empty_files(spark, tmp_path):
    file_contents = {
        "...E_Fim é.csv": "dots",
        "_Uno+1%.csv": "é",
        "Ação 100%+[1].csv": "plain",
        "empty.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    (tmp_path / "_subfolder").mkdir()
    assert dict(collect_sorted_tuples(landing.list_folder(spark, str(tmp_path)))) == {
        n: len(t.encode()) for n, t in file_contents.items()
    }
    rows = collect_sorted_tuples(
        landing.read_folder(spark, str(tmp_path)), "file_id", "file_name", "file_text"
    )
    assert rows == [
        (file_id, *file)
        for file_id, file in enumerate(sorted(file_contents.items()), 1)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_exports_round_trip_unchanged(spark, tmp_path, file_format):
    titles_df = literal_table(
        spark, [" pad ", 'a,"b"\nc', "back\\slash", "", None], "title"
    )
    name = sinks.add_timestamp_suffix("titles", datetime(2025, 3, 7, 9, 5))
    for _ in range(2):
        assert collect_sorted_tuples(
            sinks.write_tables({name: titles_df}, str(tmp_path), file_format)[name]
        ) == collect_sorted_tuples(titles_df)
    assert [path.name for path in tmp_path.iterdir()] == ["titles_2025-03-07_09-05"]


def test_warehouse_table_supports_reset_append_and_query(spark, tmp_path):
    warehouse = Connection("parquet", {"path": str(tmp_path)})
    numbers_table = warehouse.table("numbers")
    numbers_table.replace(spark.range(5))
    numbers_table.reset(spark, "id bigint")
    for _ in range(2):
        numbers_table.append(
            spark.range(2).selectExpr("id", "'dropped' AS other"), ["id"]
        )
    assert collect_sorted_tuples(numbers_table.read(spark)) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_tuples(
        warehouse.query(spark, "SELECT sum(id) FROM {source}", source="numbers")
    ) == [(2,)]


def test_jdbc_pushes_down_query_and_hides_credentials_from_repr():
    # The URL and password are dummy values.
    options = {"url": "jdbc:example://warehouse.example/sales", "password": "made-up"}
    connection = Connection("jdbc", options)
    mock_spark = MagicMock()
    connection.query(mock_spark, "SELECT 1 FROM {feed}", feed="ads.lines")
    mock_spark.read.format("jdbc").options.assert_called_once_with(
        **options, query="SELECT 1 FROM ads.lines"
    )
    lines_table = connection.table("ads.lines", numPartitions="8")
    assert lines_table.options == options | {
        "dbtable": "ads.lines",
        "numPartitions": "8",
    }
    assert "made-up" not in repr(connection) + repr(lines_table)


def test_job_tags_propagate_to_concurrent_steps_and_are_cleared_on_exit(spark):
    def get_job_description():
        return spark.sparkContext.getLocalProperty("spark.job.description")

    with tagged(spark, {"team": "media"}):
        assert run_concurrently(spark, get_job_description) == ['{"team": "media"}']
    assert get_job_description() is None


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    warehouse = Connection("parquet", {"path": str(tmp_path)})
    targets = [warehouse.table("first"), warehouse.table("second")]
    sinks.publish(
        targets[0].replace(spark.range(2)).selectExpr("id + 1 AS id"), targets
    )
    assert [collect_sorted_tuples(target.read(spark)) for target in targets] == [
        [(1,), (2,)]
    ] * 2


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            versioned_table.read().selectExpr(
                "IF(id < 2, id + 10, raise_error('stopped')) AS id"
            )
        )
    assert collect_sorted_tuples(versioned_table.read()) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_tuples(
            versioned_table.replace(versioned_table.read().filter("id > 1"))
        )
        == collect_sorted_tuples(versioned_table.read())
        == [(2,)]
    )


def test_upserts_are_idempotent_across_replays_and_snapshots(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {None: 3}, {"a": 4}]
    ):
        for _ in range(2):
            upsert_table.upsert(
                spark.createDataFrame(list(updates.items()), "key string, n int"),
                batch_id,
            )
        expected |= updates
        assert sorted(collect_sorted_tuples(upsert_table.read()), key=str) == sorted(
            expected.items(), key=str
        )


def test_lookup_is_measured_only_if_size_bound_exceeds_broadcast_threshold(spark):
    checkpointed = checkpoint(spark.range(10))
    subset_df = checkpointed.frame.filter("id < 3")
    assert checkpointed.bound(subset_df).frame is subset_df
    measured = replace(checkpointed, size_bytes=1 << 40).bound(subset_df)
    assert (measured.rows, measured.is_small) == (3, True)


def test_checkpoints_record_stats_and_use_configured_dir(spark):
    checkpointed = checkpoint(
        spark.range(10).selectExpr("id", "repeat('é', 500) AS text"), top="max(id)"
    )
    assert (checkpointed.rows, checkpointed.measures) == (10, {"top": 9})
    assert 10_000 < checkpointed.size_bytes < 11_000
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert configured_dir in spark.sparkContext.getCheckpointDir()
    assert output_folder(spark).startswith(configured_dir)


def test_checkpoints_use_new_dir_after_reconfiguration(spark, tmp_path):
    original_dir = get_shared_dir(spark)
    build_session(config={"spark.checkpoint.dir": str(tmp_path)})
    try:
        checkpointed = checkpoint(spark.range(1))
    finally:
        build_session(config={"spark.checkpoint.dir": original_dir})
    assert list(tmp_path.glob("*/rdd-*")) and checkpointed.frame.count() == 1


def test_missing_column_is_not_read_as_null(spark, tmp_path):
    spark.sql("SELECT 'nm1' AS NAME_ID, 1 AS unknown").write.parquet(
        f"{tmp_path}/people.parquet"
    )
    assert Tables(spark, str(tmp_path))["people"].columns == ["name_id"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
