"""Read delivered text files as a DataFrame of ``file_id``, ``file_name``, ``landed_at`` and ``file_text``.

Files come from either a landing table, which retains every delivery, or a file system folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from concilio.operators.aggregates import last_per_key
from concilio.operators.lookup import join_lookup
from concilio.operators.ordering import add_row_number
from concilio.sources.paths import qualify_path
from concilio.workspace import checkpoint

DELIVERY_ORDER = ("landed_at", "file_id")


def deliveries(landing_files: DataFrame, folder: str) -> DataFrame:
    """Filter the landing table to the deliveries for one folder."""
    return landing_files.filter(col("folder") == folder).drop("folder")


def latest_deliveries(delivered: DataFrame) -> DataFrame:
    """Return the timestamp and id of the latest delivery for each file name."""
    return last_per_key(
        delivered.select("file_name", *DELIVERY_ORDER), ["file_name"], DELIVERY_ORDER
    )


def get_latest_files(delivered: DataFrame) -> DataFrame:
    """Return the latest delivery of each file with its text, using a semi join on id to avoid shuffling the text."""
    return join_lookup(
        delivered,
        latest_deliveries(delivered).select("file_id"),
        ["file_id"],
        "left_semi",
    )


def build_file_inventory(landing_files: DataFrame) -> DataFrame:
    """Return each file's delivery count and the id, timestamp and size of its latest delivery."""
    latest_expr = "max(struct(landed_at, file_id, bigint(coalesce(octet_length(file_text), 0)) AS size_bytes))"
    return (
        landing_files.groupBy("folder", "file_name")
        .agg(expr("count(*) AS deliveries"), expr(f"{latest_expr} AS latest"))
        .select(
            "folder",
            "file_name",
            "deliveries",
            "latest.file_id",
            "latest.landed_at",
            "latest.size_bytes",
        )
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the names and sizes of the files in a file system folder without reading their content."""
    files_df = (
        _read_visible_files(spark, folder)
        .drop("content")
        .unionByName(_read_hidden_and_empty_files(spark, folder))
    )
    return files_df.select("file_name", "size_bytes")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's UTF-8 files as deliveries, assigning ids in name order. Only the names are sorted."""
    uri = _to_arrow_uri(spark, folder)

    def read_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for index, name in enumerate(batch["file_name"].to_pylist()):
                with file_system.open_input_file(f"{path}/{name}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield batch.slice(index, 1).append_column("content", content)

    visible_df = _read_visible_files(spark, folder)
    skipped_df = checkpoint(_read_hidden_and_empty_files(spark, folder)).frame
    file_ids_df = add_row_number(
        visible_df.select("file_name").union(skipped_df.select("file_name")),
        ["file_name"],
        "file_id",
    )
    files_df = visible_df.union(
        skipped_df.repartition("file_name").mapInArrow(read_content, visible_df.schema)
    )
    return join_lookup(files_df, file_ids_df, ["file_name"]).selectExpr(
        "file_id",
        "file_name",
        "timestampadd(MILLISECOND, modified_millis, TIMESTAMP_NTZ '1970-01-01') AS landed_at",
        "make_valid_utf8(string(content)) AS file_text",
    )


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.load(folder, "binaryFile")
        .filter("length > 0")
        .selectExpr(
            "url_decode(replace(substring_index(_metadata.file_path, '/', -1), '+', '%2B')) AS file_name",
            "length AS size_bytes",
            "unix_millis(modificationTime) AS modified_millis",
            "content",
        )
    )


def _read_hidden_and_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files Spark's readers skip: empty files and names starting with '.' or '_' (e.g. the title '...E Fim')."""
    uri = _to_arrow_uri(spark, folder)

    def list_skipped_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        rows = [
            {
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_millis": entry.mtime_ns // 1_000_000,
            }
            for entry in file_system.get_file_info(FileSelector(path))
            if entry.is_file
            and (not entry.size or entry.base_name.startswith((".", "_")))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(0, 1, 1, 1).mapInArrow(
        list_skipped_files,
        "file_name string, size_bytes bigint, modified_millis bigint",
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@")
