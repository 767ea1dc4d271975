"""Read and write tables through any Spark data source: JDBC, a vendor warehouse connector, or plain files."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """A data source format and its options. If ``path`` is set, tables are stored under that folder."""

    format: str
    # Options may contain credentials, so exclude them from repr to keep them out of logs and tracebacks.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, **options: str) -> WarehouseTable:
        """Return a table reference with any extra ``options``, such as partition bounds for a parallel JDBC read."""
        location = (
            {"path": f"{self.options['path']}/{name}"}
            if "path" in self.options
            else {"dbtable": name}
        )
        return WarehouseTable(self.format, {**self.options, **location, **options})

    def query(self, spark: SparkSession, sql: str, **tables: str) -> DataFrame:
        """Run ``sql``, replacing each ``{alias}`` placeholder with the table named by that keyword argument.

        The query is pushed down to the database, or run by Spark for file-based connections.
        """
        if "path" in self.options:
            return spark.sql(
                sql,
                **{
                    alias: self.table(name).read(spark)
                    for alias, name in tables.items()
                },
            )
        statement = sql.format(**tables) if tables else sql
        return (
            spark.read.format(self.format)
            .options(**self.options, query=statement)
            .load()
        )


@dataclass(frozen=True)
class WarehouseTable:
    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self._write(df, "overwrite")
        return self.read(df.sparkSession)

    def reset(self, spark: SparkSession, schema: str) -> None:
        """Create or overwrite the table as an empty table with the given schema."""
        self._write(empty_table(spark, schema), "overwrite")

    def append(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        self._write(df.select(*columns) if columns else df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format(self.format).options(**self.options).mode(mode).save()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def literal_table(
    spark: SparkSession, values: Sequence[str | None], name: str
) -> DataFrame:
    """Create a DataFrame from ``values``, with a 1-based ``row_id`` and a string column named by ``name``."""
    return spark.createDataFrame(
        list(enumerate(values, 1)), f"row_id bigint, {name} string"
    )


@contextmanager
def tagged(spark: SparkSession, tags: Mapping[str, str]) -> Iterator[None]:
    """Set the description of Spark jobs started in this context to ``tags`` as JSON, for auditing and billing."""
    context = spark.sparkContext
    previous_description = context.getLocalProperty("spark.job.description")
    context.setJobDescription(json.dumps(dict(tags), sort_keys=True))
    try:
        yield
    finally:
        context.setJobDescription(previous_description)
